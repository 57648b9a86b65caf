import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.partitioning import _murmur3_bytes, bucket, days, hours, months, parse_spec, truncate, years


def _ts_frame(spark, values):
    rows = [(int(v.timestamp() * 1_000_000),) for v in values]
    return spark.createDataFrame(rows, "us long").select(F.timestamp_micros("us").alias("ts"))


def test_time_units(spark):
    vals = [dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    df = _ts_frame(spark, vals).select(years("ts"), months("ts"), days("ts"), hours("ts"))
    assert [tuple(r) for r in df.collect()] == [(54, 648, 19724, 473379), (-1, -1, -1, -1)]


def test_bucket_of_longs(spark):
    df = spark.createDataFrame([(34,), (0,), (-1,), (None,)], "v long")
    got = [r[0] for r in df.select(bucket(16, F.col("v"), T.LongType())).collect()]
    assert got == [3, 12, 8, None]


@pytest.mark.parametrize("text,expected", [
    ("", 0), ("hello", 613153351), ("The quick brown fox jumps over the lazy dog", 776992547)])
def test_murmur3_reference_vectors(text, expected):
    assert _murmur3_bytes(text.encode()) == expected


def test_string_bucket_matches_python(spark):
    words = ["abc", "abcd", "7e9209d1d856e4fd", "Ünïcode", None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(bucket(8, F.col("s"), T.StringType())).collect()]
    want = [None if w is None else (_murmur3_bytes(w.encode()) & 0x7FFFFFFF) % 8 for w in words]
    assert got == want


def test_truncate(spark):
    df = spark.createDataFrame([(-1, "SKU-1"), (1_999_999, "ab"), (None, None)], "v long, s string")
    got = [tuple(r) for r in df.select(truncate(10, F.col("v"), T.LongType()), truncate(4, F.col("s"), T.StringType())).collect()]
    assert got == [(-10, "SKU-"), (1_999_990, "ab"), (None, None)]


def test_parse_spec():
    assert parse_spec("days(placed at)").column == "placed_at_day"
    assert parse_spec("bucket(16, account_id)").param == 16
    assert parse_spec("truncate(4, sku)").column == "sku_trunc"
    assert parse_spec("Signup.Date").column == "Signup_Date"
