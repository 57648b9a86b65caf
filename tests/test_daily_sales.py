"""Sales refreshed delivery by delivery against a full computation in plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from lakeload.plans import daily_sales
from lakeload.plans.daily_sales import refresh_sales
from lakeload.sinks.tables import new_database

COLUMNS = "order_id long, placed_at timestamp, currency string, status string, total_gross decimal(38,18), landed_at timestamp, feed string, line_no long"


def test_sales_follow_corrected_orders(spark, monkeypatch):
    r = random.Random(4)
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    # Made-up orders, many of which come again with another day, status or total.
    landings = [[(r.choice([None, *range(15)]), r.choice([None, start + dt.timedelta(hours=r.randrange(72))]), r.choice(["EUR", None]), r.choice(["open", "paid"]),
                  r.choice([None, Decimal(r.randrange(-10**9, 10**9)).scaleb(-7)]), start + dt.timedelta(days=k), "f", n) for n in range(12)] for k in range(5)]
    database, _ = new_database(spark)
    merge = daily_sales.merge_by_key

    def stopping(changes, table, *more):
        if stop_at in table:
            raise OSError("stopped")
        merge(changes, table, *more)

    landed = []
    for number, rows in enumerate(landings):
        landed += rows
        frame = spark.createDataFrame(rows, COLUMNS)
        for stop_at in ("current_orders", "daily_sales"):
            monkeypatch.setattr(daily_sales, "merge_by_key", stopping)
            with pytest.raises(OSError):
                refresh_sales(frame, database, number)
            monkeypatch.setattr(daily_sales, "merge_by_key", merge)
        for _ in range(2 if number in (1, 4) else 1):  # a refresh repeated as a whole changes nothing
            refresh_sales(frame, database, number)
        last, wanted = {}, {}
        for row in sorted(landed, key=lambda x: (x[5], x[7])):
            last[row[0]] = row
        last.pop(None, None)
        for _, placed, currency, status, total, *_ in last.values():
            group = wanted.setdefault((placed and placed.date(), currency, status), [0, Decimal(0)])
            group[0] += 1
            group[1] += total or 0
        got = {(x.day, x.currency, x.status): (x.orders, x.gross) for x in daily_sales.daily_sales(spark, database).collect()}
        assert got == {g: (n, total.quantize(Decimal("0.000001"), "ROUND_HALF_UP")) for g, (n, total) in wanted.items()}
