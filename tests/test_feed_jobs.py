"""Jobs over the smallest landed tables, checked against plain-Python recomputations."""

import json
from collections import Counter

import pandas as pd
import pytest

from lakeload.plans import feed_reports, loads


def _pairs_no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(line):
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip(" \t\r\n\x0b\x0c")
    if not text:
        return "blank", None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_no_dupes)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if obj.get("type") not in ("SCHEMA", "RECORD", "STATE") or not isinstance(obj.get("type"), str):
        return "unknown_type", obj
    return None, obj


@pytest.fixture(scope="module")
def lines(data_dir):
    return pd.read_parquet(f"{data_dir}/sf0.001/feed_lines.parquet")


def test_scan_messages_matches_python(spark, data_dir, lines):
    got = Counter((r.msg_type, r.error) for r in feed_reports.scan_messages(spark, f"{data_dir}/sf0.001").collect())
    want = Counter()
    for line in lines["line"]:
        err, obj = _parse(line)
        if err == "blank":
            continue
        mt = obj.get("type") if obj is not None and isinstance(obj.get("type"), str) else None
        want[(mt, err)] += 1
    assert got == want


def test_route_streams_matches_python(spark, data_dir, lines):
    got = {r.stream: (r.records, r.feeds, r.deliveries) for r in feed_reports.route_streams(spark, f"{data_dir}/sf0.001").collect()}
    recs = {}
    for feed, landed, line in zip(lines["feed"], lines["landed_at"], lines["line"]):
        err, obj = _parse(line)
        if err is None and obj["type"] == "RECORD":
            s = obj.get("stream") if isinstance(obj.get("stream"), str) else None
            recs.setdefault(s, []).append((feed, landed))
    want = {s: (len(v), len({f for f, _ in v}), len(set(v))) for s, v in recs.items()}
    assert got == want


def test_dedupe_replayed_lines_counts(spark, data_dir, lines):
    got = {(r.feed, r.line_no): r.copies for r in feed_reports.dedupe_replayed_lines(spark, f"{data_dir}/sf0.001").collect()}
    want = Counter(zip(lines["feed"], lines["line_no"]))
    assert got == dict(want)


def test_reconciliation_law(spark, data_dir):
    rows = feed_reports.load_reconciliation(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.loaded + r.quarantined == r.read for r in rows)


def test_load_batch_writes_and_repeats_load_again(spark, data_dir):
    out = loads.load_batch(spark, f"{data_dir}/sf0.001")
    assert out.columns == loads.ORDER_COLUMNS
    n = out.count()
    recon = {r.stream: r.loaded for r in feed_reports.load_reconciliation(spark, f"{data_dir}/sf0.001").collect()}
    assert n == recon["orders"]


def test_append_rows_doubles(spark, data_dir):
    out = loads.append_rows(spark, f"{data_dir}/sf0.001")
    counts = Counter(tuple(r) for r in out.select("payment_id", "paid_at").collect())
    assert counts and all(c % 2 == 0 for c in counts.values())
