"""Repeated deliveries, repaired tables and interrupted loads end up with the right rows."""

import datetime as dt
import json

from conftest import feed_frame

from lakeload.plans import feed_reports, loads
from lakeload.plans.common import Feed, ensure_checkpoint_dir
from lakeload.sinks.tables import new_database

# Made-up messages for the test.
ORDERS = {"type": "object", "required": ["order_id"], "properties": {
    "order_id": {"type": "integer"}, "account_id": {"type": "integer"}, "placed at": {"type": "string", "format": "date-time"},
    "status": {"type": "string", "enum": ["open", "closed"]}, "total, gross": {"type": "number"}, "currency": {"type": "string"},
    "lines": {"type": "array", "items": {"type": "object", "required": ["sku"], "properties": {"sku": {"type": "string"}, "qty": {"type": "integer"}}}},
    "shipping": {"type": "object", "properties": {"method": {"type": "string"}}}}}
SCHEMA = json.dumps({"type": "SCHEMA", "stream": "orders", "key_properties": ["order_id"], "schema": ORDERS})


def order(number, **more):
    return json.dumps({"type": "RECORD", "stream": "orders", "record": {"order_id": number, **more}})


def state(position):
    return json.dumps({"type": "STATE", "value": {"position": position}})


def test_a_file_landed_again_replaces_its_rows(spark):
    database, _ = new_database(spark)
    ensure_checkpoint_dir(spark)
    lines = (feed_frame(spark, [SCHEMA, order(1), order(1), order(2)], feed="a")
             .union(feed_frame(spark, [SCHEMA, order(3)], feed="b"))
             .union(feed_frame(spark, [SCHEMA, order(4)], feed="c"))
             .union(feed_frame(spark, [SCHEMA, order(2), order(5), order(5)], feed="a", landed="2026-09-05 00:00:00"))
             .union(feed_frame(spark, [SCHEMA, order("no number")], feed="c", landed="2026-09-06 00:00:00")))
    for _ in range(2):  # a load repeated as a whole changes nothing
        name = loads.load_deliveries(Feed(spark, "", landed=lines), database)
        rows = sorted((r.feed, r.order_id) for r in spark.table(name).collect())
        assert rows == [("a", 2), ("a", 5), ("a", 5), ("b", 3)]


def test_accounts_are_overwritten_by_their_latest_versions(spark):
    early, late = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)
    rows = [(1, "old", early, late), (1, "new", late, early), (2, "first", None, early), (2, "second", None, late),
            (3, "undated", None, late), (3, "dated", early, None), (4, "same", early, early), (4, "same", early, early)]
    table = spark.createDataFrame(rows, "id long, full_name string, updated_at timestamp, _loaded_at timestamp")
    name = loads.write_table(table, "accounts", [])
    loads.keep_latest_accounts(spark, name)
    assert sorted((r.id, r.full_name) for r in spark.table(name).collect()) == [(1, "new"), (2, "second"), (3, "dated"), (4, "same")]


def test_an_interrupted_load_resumes_once(spark):
    database, _ = new_database(spark)
    lines = (feed_frame(spark, [order(1), state(1), order(2), order(2), state(2)], feed="a")
             .union(feed_frame(spark, [order(3), "no message", state(3), order(4)], feed="b")))
    commits = spark.createDataFrame([(7, "a", 2), (7, "a", 1), (8, "a", 5)], "config_id long, feed string, last_line_no long")
    configs = spark.createDataFrame([(7, ["orders"]), (8, ["payments"]), (9, ["orders"])], "config_id long, streams array<string>")
    loads.load_rest(Feed(spark, "", landed=lines), commits, configs, database)
    rest = sorted((r.config_id, r.feed, r.line_no) for r in spark.table(f"{database}.resumed").collect())
    assert rest == [(7, "a", 3), (7, "a", 4), (7, "b", 1), (7, "b", 4)]
    bookmarks = spark.table(f"{database}.load_commits")
    assert sorted((r.config_id, r.feed, r.last_line_no, r.state) for r in bookmarks.collect()) == [
        (7, "a", 5, '{"position":2}'), (7, "b", 3, '{"position":3}')]
    again, _ = new_database(spark)
    loads.load_rest(Feed(spark, "", landed=lines), bookmarks, configs, again)
    assert [(r.feed, r.line_no) for r in spark.table(f"{again}.resumed").collect()] == [("b", 4)]  # no STATE follows it


def test_records_after_a_commit_are_counted_across_bins(spark):
    lines = [("a", n) for n in (1, 2, 2, 3, 4, 5, 9, 12)] + [("b", 1)]
    committed = [(c, "a", n) for c, n in enumerate((0, 1, 2, 4, 7, 12))] + [(9, "none", 3)]
    found = feed_reports.records_after(
        spark.createDataFrame([(*c, dt.datetime(2026, 9, 1)) for c in committed],
                              "config_id long, feed string, committed_line_no long, last_committed_at timestamp"),
        spark.createDataFrame(lines, "feed string, line_no long"), bin_width=3)
    assert {r.config_id: r.remaining_records for r in found.collect()} == {
        c: sum(f == feed and n > at for f, n in lines) for c, feed, at in committed}


def test_invalid_orders_list_every_fault(spark, tmp_path):
    lines = [order(0, status="OPEN"), SCHEMA, order(1), order(2, status="OPEN", lines=[{"qty": 1}, {"sku": "a", "qty": 1.5}, {"qty": 2}]),
             order(None), order("3", shipping={"method": 4}), json.dumps({"type": "RECORD", "stream": "orders", "record": {"placed at": "2026-02-30T00:00:00Z"}})]
    feed_frame(spark, lines).write.parquet(str(tmp_path / "feed_lines.parquet"))
    found = {r.line_no: (r.order_id, list(r.reasons)) for r in feed_reports.validate_records(spark, str(tmp_path)).collect()}
    assert found == {
        4: ("2", ["lines[].qty: type", "lines[].sku: missing", "status: enum"]),
        5: ("null", ["order_id: null"]),
        6: ('"3"', ["order_id: type", "shipping.method: type"]),
        7: (None, ["order_id: missing", "placed at: format"])}
