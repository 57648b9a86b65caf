"""Values of the core jobs over a small feed, against rows written by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from conftest import feed_frame

from lakeload.functions.jsonvalues import json_by_value
from lakeload.operators.flatten import flatten
from lakeload.operators.maps import apply_map, fan_in, map_streams
from lakeload.plans import feed_reports, loads
from lakeload.sinks.tables import ConformError, append, new_database

UTC = dt.timezone.utc
# Made-up messages for the test.
TIME = {"type": "string", "format": "date-time"}
ORDERS = {"type": "object", "required": ["order_id"], "properties": {
    "order_id": {"type": "integer"}, "account_id": {"type": ["integer", "null"]}, "placed at": TIME, "status": {"type": "string"}, "total, gross": {"type": "number"},
    "currency": {"type": "string"}, "lines": {"type": "array", "items": {"type": "object", "properties": {"sku": {"type": "string"}, "qty": {"type": "integer"}, "unit_price": {"type": "number"}}}},
    "shipping": {"type": "object", "properties": {"method": {"type": "string"}, "address": {"type": "object", "properties": {"city": {"type": "string"}}}}}}}
ACCOUNTS = {"type": "object", "required": ["id"], "properties": {
    "id": {"type": "integer"}, "full name": {"type": "string"}, "e-mail": {"type": "string"}, "Signup.Date": TIME, "balance": {"type": "number"}, "tier": {"type": "string"},
    "updated_at": TIME, "tags": {"type": "array", "items": {"type": ["string", "null"]}}, "address": {"type": "object", "properties": {"city": {"type": "string"}}}}}
PAYMENTS = {"type": "object", "required": ["payment_id"], "properties": {"payment_id": {"type": "integer"}, "card": {"type": "object", "properties": {"brand": {"type": "string"}}}}}
VIEWS = {"type": "object", "properties": {"session": {"type": "string"}, "url": {"type": "string"}, "viewed_at": TIME, "duration_ms": {"type": ["integer", "null"]}}}


def record(stream, text):
    return f'{{"type": "RECORD", "stream": "{stream}", "time_extracted": "2026-09-01T02:00:00+02:00", "record": {text}}}'


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("core")
    schemas = [json.dumps({"type": "SCHEMA", "stream": s, "key_properties": k, "schema": d})
               for s, k, d in [("orders", ["order_id"], ORDERS), ("accounts", ["id"], ACCOUNTS), ("payments", ["payment_id"], PAYMENTS), ("page_views", [], VIEWS)]]
    lines = schemas + [
        record("orders", '{"order_id": 1, "account_id": 42, "placed at": "2026-09-01T00:30:00+02:00", "status": "open", "total, gross": 12.50, "currency": "EUR",'
                         ' "lines": [{"sku": "a", "qty": 2, "unit_price": 0.5}], "shipping": {"method": "air", "address": {"city": "Ørby"}}}'),
        record("orders", '{"order_id": 1, "total, gross": 100}'), record("orders", '{"order_id": 1, "total, gross": 1e2}'), record("orders", '{"order_id": 1.0}'),
        record("accounts", '{"id": 7, "full name": " Ann ", "e-mail": " A@x.example", "tags": ["x", null], "address": {"city": "Ørby", "geo": {"lat": 1.50,  "n": [1 ]}, "zip": 1.50e1}}'),
        record("accounts", '{"id": 8, "updated_at": "2026-09-01T00:00:00Z"}'), record("accounts", '{"id": 8, "tier": "pro", "updated_at": "2026-09-02T00:00:00Z"}'),
        record("payments", '{"payment_id": 3, "card": {"brand": "visa", "last4": "0000"}}'),
        record("page_views", '{"session": "s", "url": "/", "duration_ms": 1001}'), record("page_views", '{"session": "t", "duration_ms": 1000}'), record("page_views", '{"session": "u"}')]
    feed_frame(spark, lines).write.parquet(str(folder / "feed_lines.parquet"))
    maps = [(2, "accounts", ["accounts"], ["tier"], 1, '{"accounts": {"drop": ["tags"]}}'), (9, "views", ["page_views"], None, None, '{"page_views": {"filter": "duration_ms > 1000"}}'),
            (12, "split", ["orders", "page_views"], None, None, '{"page_views": null, "open": {"source": "orders", "filter": "status = \'open\'"}}')]
    spark.createDataFrame(maps, "config_id long, table_name string, streams array<string>, partition_by array<string>, flatten_max_depth int, stream_maps string").write.parquet(
        str(folder / "load_configs.parquet"))
    at = dt.datetime(2026, 9, 1, 12, tzinfo=UTC)
    spark.createDataFrame([(8, "old", None, None, None, "free", at, at), (9, "kept", None, None, Decimal("1.5"), None, None, at)],
                          "id long, full_name string, email string, signup_date timestamp, balance decimal(38,18), tier string, updated_at timestamp, _loaded_at timestamp"
                          ).write.parquet(str(folder / "account_snapshot.parquet"))
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_metadata_of_loaded_orders(spark, feed):
    first = min(loads.record_metadata(spark, feed).collect(), key=lambda r: r._line_no)
    assert (first.order_id, first._line_no, first._feed) == (1, 5, "landing/tap-x/2026-09-01/run-1.jsonl")
    assert first._extracted_at.astimezone(UTC) == dt.datetime(2026, 9, 1, tzinfo=UTC) and first._loaded_at.astimezone(UTC) == loads.LOAD_TIME


def test_stream_maps(spark, feed):
    assert rows(loads.map_columns(spark, feed)) == [(1, "open", "EUR", Decimal("12.5")), (1, None, None, Decimal(100)), (1, None, None, Decimal(100))]
    assert rows(loads.map_filter(spark, feed)) == [("s", "/", None, 1001)]
    assert rows(loads.map_streams(spark, feed)) == [("accounts", 3), ("open", 1), ("orders", 3), ("payments", 1)]
    people = spark.createDataFrame([(1, "x"), (2, None)], "`a b` int, c string")
    mapped = apply_map(people, {"filter": "c <> 'y'", "derive": {"d": "`a b` + 1"}, "drop": ["c"], "rename": {"a b": "e"}})
    assert mapped.columns == ["e", "d"] and rows(mapped) == [(1, 2)]
    assert set(map_streams({"p": people}, {"p": None, "q": {"source": "p"}})) == {"q"}
    with pytest.raises(ValueError, match="nothing"):
        apply_map(people, {"keep": ["nothing"]})
    assert rows(fan_in([people, spark.createDataFrame([("z", 1.5)], "c string, f double")])) == [(1, "x", None), (2, None, None), (None, "z", 1.5)]


def test_nested_values(spark, feed):
    flat = loads.flatten_all_levels(spark, feed)
    assert [c for c in flat.columns if c.startswith("shipping")] == ["shipping__method", "shipping__address__city"]
    assert "Ørby" in {r.shipping__address__city for r in flat.collect()} and flat.count() == 3
    nested = spark.createDataFrame([(((1, None),),), ((None,),)], "a struct<b: struct<c: int, d: int>>")
    assert rows(flatten(nested, 1)) == [('{"c":1,"d":null}',), (None,)]
    values = {r.id: (r.tags, r.address) for r in loads.nested_values(spark, feed).collect()}
    assert values[7] == (["x", None], {"city": "Ørby", "geo": '{"lat": 1.50,  "n": [1 ]}', "zip": "1.50e1"}) and values[8] == (None, None)


def test_personal_fields_are_masked(spark, feed):
    import hashlib

    found = {(r.stream, r.record_id): (r.name_hash, r.email_hash, r.card_brand) for r in loads.mask_personal_fields(spark, feed).collect()}
    assert found["accounts", 7] == (hashlib.sha256(b"Ann").hexdigest(), hashlib.sha256(b"a@x.example").hexdigest(), None)
    assert found["payments", 3] == (None, None, "visa")


def test_latest_and_repeated_keys(spark, feed):
    last = {(r.stream, r.key_json): (r.line_no, r.record_json) for r in feed_reports.latest_record_per_key(spark, feed).collect()}
    assert last["orders", "[1]"] == (7, '{"order_id": 1, "total, gross": 1e2}') and last["accounts", "[8]"][0] == 11 and len(last) == 4
    assert rows(feed_reports.duplicate_keys_report(spark, feed)) == [("accounts", "[8]", 2, 2), ("orders", "[1]", 3, 2)]  # 100 is 1e2


def test_equal_numbers_have_one_text(spark):
    from pyspark.sql import functions as F

    same = [['{"a":100,"b":"1.0E2 1.0"}', '{"b":"1.0E2 1.0","a":1e2}', '{"a":100.00,"b":"1.0E2 1.0"}'], ["[20000000000, 0.00000015]", "[2e10, 1.5e-7]"], ["0.1", "1e-1"], ["10.01", "1.001e1"]]
    texts = spark.createDataFrame([(k, t) for k, group in enumerate(same) for t in group], "k int, t string")
    found = texts.select("k", json_by_value(F.parse_json("t")).alias("v")).distinct().collect()
    assert len(found) == len(same) == len({r.v for r in found})


def test_tables_are_made_once_and_refreshed(spark, feed):
    columns = {r.column_name: (r.data_type, r.is_partition, r.ordinal) for r in loads.create_table(spark, feed).collect()}
    assert columns["tier"][1] and columns["full_name"] == ("string", False, 2) and columns["address__city"][0] == "string"
    assert "tags" not in columns and "payment_id" not in columns
    assert sorted(r.id for r in loads.refresh_table(spark, feed).collect()) == [8, 9]


def test_batches_that_do_not_fit_are_rejected(spark, feed):
    appended = loads.append_conform(spark, feed)
    assert sorted(r.id for r in appended.collect()) == [7, 8, 8, 8, 9]  # the second batch has columns that the table lacks
    database, _ = new_database(spark)
    name = loads.write_table(spark.createDataFrame([(1, "x")], "a long, b string"), "t", None, database)
    append(spark.createDataFrame([(2,)], "A int"), name)
    for batch, reason in [(spark.createDataFrame([(1, 2)], "a long, c int"), "extra: c"), (spark.createDataFrame([("1",)], "a string"), "type: a")]:
        with pytest.raises(ConformError, match=reason):
            append(batch, name)
    assert rows(spark.table(name)) == [(1, "x"), (2, None)]


def test_accounts_are_merged_by_id(spark, feed):
    merged = {r.id: (r.full_name, r.tier) for r in loads.upsert_accounts_by_key(spark, feed).collect()}
    assert merged == {7: (" Ann ", None), 8: (None, "pro"), 9: ("kept", None)}
