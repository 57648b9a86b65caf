"""CSV record assembly checked against Python's csv module on the smallest exports."""

import csv
import io

import pandas as pd

from lakeload.plans import csv_loads


def _python_records(data_dir):
    lines = pd.read_parquet(f"{data_dir}/sf0.001/csv_lines.parquet").sort_values(["file", "line_no"])
    out = {}
    for file, g in lines.groupby("file"):
        text = "\n".join(g["text"])
        rows = list(csv.reader(io.StringIO(text, newline="")))
        out[file] = [[c.rstrip("\r") if i == len(r) - 1 else c for i, c in enumerate(r)] for r in rows]
    return out


def test_malformed_and_loaded_counts_match_csv_module(spark, data_dir):
    recs = _python_records(data_dir)
    want_bad = sorted((f, i, len(r)) for f, rows in recs.items() for i, r in enumerate(rows[1:], 1) if len(r) != len(rows[0]))
    got_bad = sorted((r.file, r.record_no, r.fields) for r in csv_loads.csv_malformed_rows(spark, f"{data_dir}/sf0.001").collect())
    assert got_bad == want_bad
    want_good = sum(1 for rows in recs.values() for r in rows[1:] if len(r) == len(rows[0]))
    assert csv_loads.load_csv_export(spark, f"{data_dir}/sf0.001").count() == want_good


def test_values_keep_padding_and_quotes_removed(spark, data_dir):
    recs = _python_records(data_dir)
    want = sorted(tuple(None if v == "" else v for v in r[:2]) for rows in recs.values() for r in rows[1:] if len(r) == len(rows[0]))
    got = sorted((r.ship_date, r.depot) for r in csv_loads.load_csv_export(spark, f"{data_dir}/sf0.001").collect())
    assert got == want
