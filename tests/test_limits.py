"""Values at and beyond the sizes where loads used to lose data. All records are made up."""

import decimal
import json
import random
from decimal import Decimal

import pytest
from conftest import feed_frame
from pyspark.sql import functions as F

from lakeload.functions.exactsums import exact_product, exact_sum, rounded
from lakeload.operators.typing import collect_schemas, stream_records, with_schema
from lakeload.plans import feed_reports
from lakeload.plans.csv_loads import well_formed
from lakeload.sinks.tables import append, ensure_table, new_database, table_path
from lakeload.sources.csv_export import split_fields
from lakeload.sources.messages import envelope, scan_messages


def test_a_line_is_one_object_and_nothing_else(spark):
    good = '{"type":"STATE","value":{}}'
    lines = [good, good + ' {"x":1}', good + " junk}", good + ",0", good + "," + good, "[" + good + "]", " ", "﻿" + good + "\r"]
    got = {r["line_no"]: r["error"] for r in scan_messages(feed_frame(spark, lines)).collect()}
    assert got == {1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed", 8: None}


def as_reported(amount):
    """An exact amount rounded once to six decimals, or None if it is too large for the column."""
    return None if abs(amount) >= 10**32 else amount.quantize(Decimal("0.000001"), decimal.ROUND_HALF_UP)


def test_amounts_are_exact_and_rounded_once(spark):
    r = random.Random(1)
    prices = [Decimal(x) for x in ("12.345678901234567891", "0.000000000000000001", "77511488210909360877.476712000000000001", "99999999999999999999.999999999999999999",
                                   "0.0000005", "0.000000499999999999", "1.9999995", "2.5", "0")]
    prices += [Decimal(r.randrange(10**38)).scaleb(-18, decimal.Context(prec=60)) / 10**r.randrange(30) for _ in range(200)]
    with decimal.localcontext(prec=100):
        prices = [sign * p.quantize(Decimal("1e-18")) for p in prices for sign in (1, -1)]
        rows = [(n, q, p) for n, p in enumerate(prices) for q in (1, -3, 0, 2_000_000_000, 2**63 - 1, -2**63)]
        amounts = spark.createDataFrame(rows, "n int, q long, p decimal(38,18)")
        for row in amounts.select("q", "p", exact_product(F.col("q"), F.col("p")).alias("amount")).collect():
            assert row.amount == as_reported(row.q * row.p), row
        whole, rest = exact_sum(F.col("p"))
        found = amounts.groupBy((F.col("n") % 17).alias("g")).agg(whole.alias("w"), rest.alias("r")).select("g", rounded(F.col("w"), F.col("r")).alias("total")).collect()
        assert {x.g: x.total for x in found} == {g: as_reported(sum(p for n, _, p in rows if n % 17 == g)) for g in range(17)}
    nothing = spark.createDataFrame([(None, Decimal(1)), (1, None)], "q long, p decimal(38,18)")
    assert [x[0] for x in nothing.select(exact_product(F.col("q"), F.col("p"))).collect()] == [None, None]


def test_csv_fields_of_any_length(spark):
    note = "a,\"\"\n" * 40_000
    records = {",a,b": [None, "a", "b"], "": [None], "a,,": ["a", None, None], f'"{note}",x': [note.replace('""', '"'), "x"], '"",1': ["", "1"]}
    rows = spark.createDataFrame([(k,) for k in records], "record string").select("record", split_fields(F.col("record")).alias("f")).collect()
    assert {r["record"]: r["f"] for r in rows} == records


def test_csv_columns_are_found_by_name(spark):
    data = spark.createDataFrame([("f", 1, ["N", "5"], ["depot", "units"]), ("g", 1, ["7", "S"], ["units", "depot"])],
                                 "file string, record_no long, fields array<string>, header array<string>")
    got = {r["file"]: (r["depot"], r["units"], r["note"]) for r in well_formed(data, ["depot", "units", "note"]).collect()}
    assert got == {"f": ("N", "5", None), "g": ("S", "7", None)}


def test_integers_beyond_64_bits_are_faults(spark):
    schema = {"type": "SCHEMA", "stream": "orders", "key_properties": ["order_id"],
              "schema": {"type": "object", "properties": {"order_id": {"type": "integer"}}}}
    record = '{{"type":"RECORD","stream":"orders","record":{{"order_id":{}}}}}'
    lines = [record.format(1), json.dumps(schema), *(record.format(n) for n in (9_223_372_036_854_775_807, 9_223_372_036_854_775_808, '"1"'))]
    env = envelope(feed_frame(spark, lines))
    got = {r["line_no"]: (r["order_id"], r["reasons"]) for r in stream_records(with_schema(env), collect_schemas(env), "orders").collect()}
    assert got[1] == (1, []) and got[3] == (9_223_372_036_854_775_807, [])
    assert got[4][1] == got[5][1] == ["order_id: type"]


def test_lag_percentiles_are_ranks(spark, tmp_path):
    lags = [*range(0, 400, 3), 5, 5, 100_000, -20]
    record = '{{"type":"RECORD","stream":"a","record":{{}},"time_extracted":"{}"}}'
    import datetime as dt

    landed = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)
    lines = [record.format((landed - dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")) for s in lags]
    rows = spark.createDataFrame([("f", k, landed, line) for k, line in enumerate(lines)], "feed string, line_no long, landed_at timestamp, line string")
    rows.write.parquet(f"{tmp_path}/feed_lines.parquet")
    ordered, n = sorted(lags), len(lags)
    assert feed_reports.extraction_lag_quantiles(spark, str(tmp_path)).collect() == [("a", n, ordered[-(-n // 2) - 1], ordered[-(-95 * n // 100) - 1])]


def test_partitions_are_written_as_few_files(spark):
    database, _ = new_database(spark)
    rows = spark.range(4000).repartition(16).selectExpr("id", "cast(id % 3 as string) as part")
    ensure_table(rows, f"{database}.t", ["part"], table_path(spark, database, "t"))
    append(rows, f"{database}.t")
    assert spark.table(f"{database}.t").select(F.input_file_name()).distinct().count() == 3
