import datetime as dt
from decimal import Decimal

from conftest import feed_frame
from pyspark.sql import functions as F

from lakeload.operators.typing import collect_schemas, stream_records, validate_all, with_schema
from lakeload.sources.messages import messages

# A made-up two-stream feed for the test.
FEED = [
    '{"type":"SCHEMA","stream":"accounts","key_properties":["id"],"schema":{"type":"object","required":["id"],"properties":{"id":{"type":"integer"},"full name":{"type":["string","null"]},"balance":{"type":["number","null"]},"opened":{"type":["string","null"],"format":"date-time"}}}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":1,"full name":"Ada","balance":10.25,"opened":"2024-01-01T02:00:00+02:00"}}',
    '{"type":"SCHEMA","stream":"visits","key_properties":[],"schema":{"type":"object","properties":{"id":{"type":"integer"},"tags":{"type":"array","items":{"type":"string"}},"geo":{"type":"object","properties":{"city":{"type":"string"},"grid":{"type":"object","properties":{"x":{"type":"integer"}}}}}}}}',
    '{"type":"RECORD","stream":"visits","record":{"id":7,"tags":["a","b"],"geo":{"city":"Oslo","grid":{"x":3}}}}',
    '{"type":"STATE","value":{"offset":1}}',
    '{"type":"RECORD","stream":"accounts","record":{"opened":null,"balance":3,"full name":"Bo","id":2}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":2}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":"12"}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":1.9}}',
    '{"type":"RECORD","stream":"accounts","record":{"full name":"Cy"}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":3,"opened":"yesterday"}}',
    '{"type":"RECORD","stream":"accounts","record":{"id":4,"balance":12345678901234567890.123456}}',
    '{"type":"STATE","value":{"offset":2}}',
]


def _typed(spark, stream):
    env = messages(feed_frame(spark, FEED))
    cat = collect_schemas(env)
    return stream_records(with_schema(env), cat, stream)


def test_accounts_typed_and_validated(spark):
    acc = _typed(spark, "accounts").orderBy("line_no").collect()
    valid = [(r.id, r.full_name, r.balance, r.opened) for r in acc if r.valid]
    utc = dt.datetime(2024, 1, 1, 0, 0)
    assert [(v[0], v[1], v[2]) for v in valid] == [
        (1, "Ada", Decimal("10.25")), (2, "Bo", Decimal("3")), (2, None, None),
        (4, None, Decimal("12345678901234567890.123456"))]
    assert valid[0][3].astimezone(dt.timezone.utc).replace(tzinfo=None) == utc
    reasons = {r.line_no: r.reasons for r in acc if not r.valid}
    assert reasons == {8: ["id: type"], 9: ["id: type"], 10: ["id: missing"], 11: ["opened: format"]}


def test_nested_struct_and_array(spark):
    v = _typed(spark, "visits").collect()
    assert len(v) == 1 and v[0].valid
    assert v[0].tags == ["a", "b"] and v[0].geo.city == "Oslo" and v[0].geo.grid.x == 3


def test_validate_all_agrees_with_per_stream(spark):
    env = messages(feed_frame(spark, FEED))
    cat = collect_schemas(env)
    recs = with_schema(env)
    one = {(r.line_no, r.valid) for r in validate_all(recs, cat).collect()}
    per = {(r.line_no, r.valid) for s in ("accounts", "visits") for r in stream_records(recs, cat, s).collect()}
    assert one == per


def test_records_before_any_schema_convert_by_clean_name(spark):
    # Made-up lines: the first record precedes its stream's SCHEMA message.
    lines = ['{"type":"RECORD","stream":"s","record":{"placed at":"2024-01-01T00:00:00Z","n":"x"}}',
             '{"type":"SCHEMA","stream":"s","schema":{"type":"object","properties":{"placed at":{"type":"string","format":"date-time"},"n":{"type":"integer"}}}}',
             '{"type":"RECORD","stream":"s","record":{"placed at":"2024-01-01T00:00:00Z","n":5}}']
    env = messages(feed_frame(spark, lines))
    rows = stream_records(with_schema(env), collect_schemas(env), "s").orderBy("line_no").collect()
    assert [(r.line_no, r.schema_id is None, r.valid, r.n) for r in rows] == [(1, True, False, None), (3, False, True, 5)]
    assert rows[0].reasons == ["n: type"]


def test_zero_fractions_are_no_integers_and_array_paths_report_once(spark):
    # Made-up lines: one number written with a zero fraction, and two faulty items in one array.
    declared = ('{"type":"object","properties":{"n":{"type":"integer"},"lines":{"type":"array","items":{"type":"object",'
                '"required":["q"],"properties":{"q":{"type":"integer"},"p":{"type":["number","null"]}}}}}}')
    lines = ['{"type":"SCHEMA","stream":"s","schema":' + declared + '}',
             '{"type":"RECORD","stream":"s","record":{"n":5.0,"lines":[]}}',
             '{"type":"RECORD","stream":"s","record":{"n":5,"lines":[{"q":"1","p":"x"},{"p":1},{"q":null}]}}',
             '{"type":"RECORD","stream":"s","record":{"n":5,"lines":[{"q":1,"p":1.50}]}}']
    env = messages(feed_frame(spark, lines))
    rows = stream_records(with_schema(env), collect_schemas(env), "s").orderBy("line_no").collect()
    assert [r.reasons for r in rows] == [["n: type"], ["lines[].p: type", "lines[].q: type"], []]
    assert rows[2].lines[0].p == Decimal("1.5")
