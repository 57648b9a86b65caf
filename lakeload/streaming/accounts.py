"""The accounts table kept current while accounts records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.plans.common import Feed
from lakeload.plans.landing import QUARANTINE, put, table_name, undeclared
from lakeload.plans.loads import ACCOUNT_COLUMNS, incoming_accounts, latest_version, upsert_accounts
from lakeload.sinks.keyed import merge_by_key
from lakeload.sinks.tables import table_path


def start_accounts(snapshot: DataFrame, database: str) -> None:
    """Fill a new accounts table with the latest row of each id in ``snapshot``."""
    def latest(_: DataFrame, rows: DataFrame) -> DataFrame:
        return latest_version(rows, "id", [F.col("updated_at").alias("_o1"), F.col("_loaded_at").alias("_o2")]).select(*ACCOUNT_COLUMNS)

    merge_by_key(snapshot.select(*ACCOUNT_COLUMNS), table_name(database, "accounts"), table_path(snapshot.sparkSession, database, "accounts"), "id", latest)


def merge_accounts(feed: Feed, database: str, number: int) -> None:
    """Merge a micro-batch's valid accounts by id: the latest version stays, and repeating the batch changes nothing.

    Deliveries must come in the order in which they landed, as a later message wins among versions of one time.
    """
    if "accounts" not in feed.catalog.versions:
        put(undeclared(feed, ["accounts"]), database, QUARANTINE, None, number)
        return
    merge_by_key(incoming_accounts(feed), table_name(database, "accounts"), table_path(feed.spark, database, "accounts"), "id",
                 lambda existing, incoming: upsert_accounts(existing, incoming, F.current_timestamp()))
