"""A daily sales table that follows the orders as deliveries land.

Three tables stay between refreshes: every order's latest version, what each refresh changed, and the sales
themselves. A refresh takes an order's earlier version out of its group and adds the new one to its own,
so late and corrected orders cost no more than others. It first writes its changes under its number; a
refresh that is repeated after a stop finds them there, and groups remember the last refresh that they took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.exactsums import rounded, split_amount
from lakeload.plans.common import Feed, ensure_checkpoint_dir
from lakeload.plans.facts import latest
from lakeload.plans.landing import put, table_name
from lakeload.sinks.keyed import merge_by_key
from lakeload.sinks.tables import BATCH, new_database, refresh, table_path
from lakeload.sources.messages import ORDER

GROUP = ["day", "currency", "status"]
SUMS = ["orders", "whole", "rest"]


def order_versions(orders: DataFrame) -> DataFrame:
    """The last version of each order with its group, its part of the group's sums and its place in the feed."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("placed_at") / 86_400_000_000).cast("int")).alias("day")
    whole, rest = (F.coalesce(part, F.lit(0)).cast("decimal(38,0)") for part in split_amount(F.col("total_gross")))
    last = latest(orders.where("order_id is not null").select("order_id", "placed_at", "currency", "status", "total_gross", *ORDER), ["order_id"])
    return last.select("order_id", day, "currency", "status", whole.alias("whole"), rest.alias("rest"), F.struct(*ORDER).alias("place"))


def changes(known: DataFrame | None, versions: DataFrame) -> DataFrame:
    """What new ``versions`` change in the sums of their old and new groups; versions that aren't later change nothing."""
    if known is None:
        new, old = versions, versions.limit(0)
    else:
        both = versions.alias("new").join(known.alias("old"), "order_id", "left").where("old.place is null or old.place < new.place")
        new, old = both.select("new.*"), both.where("old.place is not null").select("old.*")
    signed = [rows.select(*GROUP, F.lit(sign).cast("long").alias("orders"), *[(F.col(c) * sign).cast("decimal(38,0)").alias(c) for c in ("whole", "rest")])
              for rows, sign in ((new, 1), (old, -1))]
    return signed[0].union(signed[1]).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).select(*GROUP, "orders", *[F.col(c).cast("decimal(38,0)").alias(c) for c in SUMS[1:]])


def refresh_sales(orders: DataFrame, database: str, number: int) -> None:
    """Bring the sales up to date with newly landed valid ``orders``; refreshes are numbered from 0 in order."""
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    current, changed, sales = (table_name(database, t) for t in ("current_orders", "sales_changes", "daily_sales"))
    versions = order_versions(orders).checkpoint(eager=True)
    done = spark.catalog.tableExists(changed) and spark.sql(f"SHOW PARTITIONS {changed} PARTITION ({BATCH} = {int(number)})").count() > 0
    if not done:
        known = spark.table(current) if spark.catalog.tableExists(current) else None
        put(changes(known, versions).checkpoint(eager=True), database, "sales_changes", None, number)

    def later(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        both = existing.select(*incoming.columns).union(incoming)
        return both.groupBy("order_id").agg(F.max_by(F.struct(*incoming.columns[1:]), "place").alias("last")).select("order_id", "last.*")

    merge_by_key(versions, current, table_path(spark, database, "current_orders"), "order_id", later)

    def add(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # A group that has taken this refresh already keeps its sums.
        past = F.max(F.when(~F.col("new"), F.col("refreshed")))
        both = existing.select("group", *SUMS, "refreshed", F.lit(False).alias("new")).union(incoming.select("group", *SUMS, "refreshed", F.lit(True).alias("new")))
        total = lambda c: (F.coalesce(F.sum(F.when(~F.col("new"), F.col(c))), F.lit(0))
                           + F.when(F.coalesce(past < number, F.lit(True)), F.coalesce(F.sum(F.when(F.col("new"), F.col(c))), F.lit(0))).otherwise(0))
        kinds = {"orders": "bigint", "whole": "decimal(38,0)", "rest": "decimal(38,0)"}
        return both.groupBy("group").agg(*[total(c).cast(kinds[c]).alias(c) for c in SUMS], F.max("refreshed").alias("refreshed"))

    refresh(spark, changed)
    new = spark.table(changed).where(F.col(BATCH) == number).select(F.struct(*GROUP).alias("group"), *SUMS, F.lit(number).cast("long").alias("refreshed"))
    merge_by_key(new, sales, table_path(spark, database, "daily_sales"), "group", add)


def daily_sales(spark: SparkSession, database: str) -> DataFrame:
    """Orders and exact gross total for each day, currency and status that has orders."""
    return spark.table(table_name(database, "daily_sales")).where("orders > 0").select("group.*", "orders", rounded(F.col("whole"), F.col("rest")).alias("gross"))


def refresh_daily_sales(spark: SparkSession, folder: str, refreshes: int = 3) -> DataFrame:
    """The sales after all deliveries have landed, in as many refreshes."""
    database, _ = new_database(spark)
    orders = Feed(spark, folder).valid("orders")
    times = [r[0] for r in orders.select("landed_at").distinct().orderBy("landed_at").collect()]
    size = -(-len(times) // refreshes) or 1
    for number, start in enumerate(range(0, len(times), size) if times else [0]):
        group = times[start:start + size]
        refresh_sales(orders.where(F.col("landed_at").between(F.lit(group[0]), F.lit(group[-1]))) if group else orders, database, number)
    return daily_sales(spark, database)
