import pytest
from hypothesis import given, strategies as st

from lakeload.functions.names import NameCollisionError, check_collisions, clean_name


@pytest.mark.parametrize("raw,clean", [
    ("unit price", "unit_price"), ("unit.price", "unit_price"), ("unit, price", "unit_price"),
    (" padded ", "_padded_"), ("a_ b", "a__b"), ("a\tb", "a_b"), ("a b", "a_b"),
    ("Net-Total($)", "Net-Total($)"), ("total, gross", "total_gross"), ("Signup.Date", "Signup_Date"),
])
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


@given(st.text())
def test_cleaning_is_idempotent(name):
    assert clean_name(clean_name(name)) == clean_name(name)


@pytest.mark.parametrize("pair", [("a b", "a.b"), ("id", "ID")])
def test_collisions_name_both(pair):
    with pytest.raises(NameCollisionError) as e:
        check_collisions(list(pair))
    assert pair[0] in str(e.value) and pair[1] in str(e.value)


def test_clean_name_column_matches_driver_side(spark):
    from pyspark.sql import functions as F

    from lakeload.functions.names import clean_name_col

    names = ["a b", "x.y,z", "  q ", "e-mail"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(clean_name_col(F.col("n"))).collect()]
    assert got == [clean_name(n) for n in names]
