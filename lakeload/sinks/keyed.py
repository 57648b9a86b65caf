"""Tables with one row for each key, into which changes are merged again and again.

Rows lie in buckets of their keys' hashes. A merge writes the buckets that it changes to a new folder and
then points their partitions there, one after another. A merge that stops on the way has replaced
whole buckets or left them; merging the same changes again finishes it. Replaced folders are left for
the user to delete, as readers may still use them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sinks.tables import conform, ensure_checkpoint_dir, ensure_table, new_folder, quote, refresh

BUCKET = "_key_bucket"


def merge_by_key(changes: DataFrame, table: str, path: str, key: str, latest: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``changes`` into ``table``, made at ``path`` if absent: ``latest(existing, changes)`` gives the rows to keep.

    It is called with the rows of changed buckets only and must return one row for each key. A table
    keeps the number of buckets that it was made with only if every merge names the same.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(quote(key)), F.lit(buckets)).cast("int")
    ensure_checkpoint_dir(spark)
    changes = changes.checkpoint(eager=True)
    touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())  # at most ``buckets`` numbers
    if not spark.catalog.tableExists(table):
        merged = latest(changes.limit(0), changes.limit(0))
        ensure_table(merged.withColumn(BUCKET, F.lit(0)), table, [BUCKET], path)
    if not touched:
        return
    refresh(spark, table)
    schema = spark.table(table).drop(BUCKET).schema
    merged = conform(latest(spark.table(table).where(F.col(BUCKET).isin(touched)).drop(BUCKET), changes), schema)
    folder = new_folder(spark, "merged")
    merged.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
    for b in touched:
        place = f"'{folder}/{BUCKET}={b}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BUCKET} = {b}) LOCATION {place}")
        spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET} = {b}) SET LOCATION {place}")
    refresh(spark, table)
