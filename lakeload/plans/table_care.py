"""Care for tables that loads have left: merge small files, and move to another format or partitioning.

Both write a complete copy beside the table, compare all rows of the two, and only then let the copy take
the table's name. A copy that differs is dropped and the table stays. If a run stops between the
two renames of the switch, the next one puts the table back first. Old files are left for the user to
delete, as readers may still use them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.partitioning import DERIVED, add_partition_columns, exact_key, from_exact_key
from lakeload.sinks.tables import append, ensure_table, new_database, new_folder, partition_columns, quote, refresh, table_path
from lakeload.sources.messages import read_table

log = logging.getLogger(__name__)

#: Size of a well-filled data file.
FILE_BYTES = 128 << 20


class DifferentRows(ValueError):
    """A rewritten table doesn't hold the rows of the original."""


def _comparable(name: str, t: T.DataType) -> Column:
    """A column that can be grouped; maps become their sorted entries, and 0.0 differs from -0.0."""
    if isinstance(t, T.MapType):
        return F.array_sort(F.map_entries(quote(name))).alias(name)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.struct(F.col(quote(name)), F.col(quote(name)).cast("string")).alias(name)
    return F.col(quote(name)).alias(name)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold the same rows, each as often; columns are matched by name.

    Equal rows are counted before they are shuffled, so heavily repeated ones travel once for each task.
    """
    if sorted((f.name, f.dataType.json()) for f in a.schema) != sorted((f.name, f.dataType.json()) for f in b.schema):
        return False
    columns = [_comparable(f.name, f.dataType) for f in a.schema]
    both = a.select(*columns, F.lit(1).alias("_times")).unionByName(b.select(*columns, F.lit(-1).alias("_times")))
    return both.groupBy(*[quote(c) for c in a.columns]).agg(F.sum("_times").alias("_times")).where("_times <> 0").isEmpty()


def _replaced(table: str) -> str:
    """The name that a table has while its copy takes over; the table's own name must be quoted."""
    return f"{table[:-1]}__replaced`"


def restore(spark: SparkSession, table: str) -> None:
    """Undo a switch that stopped half-way."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(_replaced(table)):
        spark.sql(f"ALTER TABLE {_replaced(table)} RENAME TO {table}")


def replace_by_copy(table: str, rows: DataFrame, copy: DataFrame, partition_by: list[str], file_format: str) -> None:
    """Write ``copy`` in place of ``table`` if it holds ``rows``, its content so far; else raise and keep the table.

    ``copy`` may add partition columns to the rows.
    """
    spark = copy.sparkSession
    new = f"{table[:-1]}__{uuid.uuid4().hex[:8]}`"
    ensure_table(copy, new, partition_by, new_folder(spark, "table"), file_format)
    try:
        copy.write.insertInto(new)  # columns are in order: partition columns come last in both
        if not same_rows(rows, spark.table(new).select(*map(quote, rows.columns))):
            raise DifferentRows(f"the copy of {table} differs; the table is unchanged")
    except Exception:
        spark.sql(f"DROP TABLE {new}")
        raise
    if spark.catalog.tableExists(_replaced(table)):  # left by a switch that stopped after its renames
        spark.sql(f"DROP TABLE {_replaced(table)}")
    spark.sql(f"ALTER TABLE {table} RENAME TO {_replaced(table)}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    spark.sql(f"DROP TABLE {_replaced(table)}")
    refresh(spark, table)
    log.info("table %s was replaced; its earlier files are no longer used", table)


def migrate_table(spark: SparkSession, table: str, file_format: str, partition_by: list[str]) -> None:
    """Move a table to another file format and partition spec. Its own columns keep every value.

    Columns that an earlier spec derived, such as ``id_bucket``, are made anew or dropped with that spec.
    ``table`` is the quoted name. Partitioning by a text column fails if that column has empty strings,
    which partitions can't tell from NULL: the comparison finds them and the table stays.
    """
    restore(spark, table)
    refresh(spark, table)
    now = spark.table(table)
    derived = [p for p in partition_columns(spark, table) if any(p == f"{c}_{suffix}" for c in now.columns for suffix in DERIVED)]
    rows = now.drop(*derived)
    copy, parts = add_partition_columns(rows, partition_by)
    ordered = copy.select(*[quote(c) for c in copy.columns if c not in parts], *map(quote, parts))
    if parts:
        ordered = ordered.hint("rebalance", *[F.col(quote(p)) for p in parts])
    replace_by_copy(table, rows, ordered, parts, file_format)


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """The table's data files with rows: partition columns, ``file``, ``bytes`` and ``rows``."""
    parts = partition_columns(spark, table)
    return (spark.table(table).select(*map(quote, parts), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy(*map(quote, parts), "file", "bytes").agg(F.count("*").alias("rows")))


def compact_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite a partitioned table so that each partition has one file for every ``file_bytes`` or part of it.

    A partition's rows are dealt evenly over its files. ``table`` is the quoted name.
    """
    restore(spark, table)
    refresh(spark, table)
    parts = partition_columns(spark, table)
    sizes = data_files(spark, table).groupBy(*map(quote, parts)).agg(F.ceil(F.sum("bytes") / file_bytes).alias("_files"))
    sizes = sizes.toDF(*[f"_p{k}" for k in range(len(parts))], "_files")
    rows = spark.table(table)
    same = [F.col(quote(p)).eqNullSafe(F.col(f"_p{k}")) for k, p in enumerate(parts)]
    number = F.pmod(F.monotonically_increasing_id(), F.greatest("_files", F.lit(1)))
    dealt = rows.join(F.broadcast(sizes), same)  # one row for each partition
    dealt = dealt.withColumn("_file", number).repartition(*map(quote, parts), "_file")
    file_format = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()["data_type"]
    replace_by_copy(table, rows, dealt.select(*map(quote, rows.columns)), parts, file_format)


ACCOUNT_COLUMNS = ["id", "full_name", "email", "signup_date", "balance", "tier", "updated_at", "_loaded_at"]


def compact_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table, appended day by day and partitioned by tier, with its small files merged.

    Returns each tier's rows and its number of files before and after.
    """
    database, _ = new_database(spark)
    table = f"`{database}`.`accounts`"
    accounts = read_table(spark, folder, "account_snapshot").select(*ACCOUNT_COLUMNS)
    day = F.floor(F.unix_micros("_loaded_at") / 86_400_000_000)
    for (loaded,) in sorted(accounts.select(day).distinct().collect(), key=lambda r: (r[0] is None, r[0])):
        batch, parts = add_partition_columns(accounts.where(day.eqNullSafe(F.lit(loaded))), ["tier"], exact=True)
        ensure_table(batch, table, parts, table_path(spark, database, "accounts"))
        append(batch, table)
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], "tier string, rows long, files_before long, files_after long")

    def files(name: str) -> DataFrame:
        return data_files(spark, table).groupBy("tier_key").agg(F.sum("rows").alias("rows"), F.count("*").alias(name))

    before = files("files_before").drop("rows").collect()  # one row for each tier, counted before the files go
    compact_table(spark, table)
    before = spark.createDataFrame(before, "tier_key string, files_before long").withColumnRenamed("tier_key", "_before")
    after = files("files_after")
    return after.join(before, after["tier_key"].eqNullSafe(before["_before"])).select(
        from_exact_key(F.col("tier_key")).alias("tier"), "rows", "files_before", "files_after")


def migrate_accounts(spark: SparkSession, folder: str, file_format: str = "orc", partition_by: tuple[str, ...] = ("bucket(16, id)",)) -> DataFrame:
    """The accounts table moved from unpartitioned Parquet to another format and spec; returns its rows."""
    database, _ = new_database(spark)
    table = f"`{database}`.`accounts`"
    accounts = read_table(spark, folder, "account_snapshot").select(*ACCOUNT_COLUMNS)
    ensure_table(accounts, table, [], table_path(spark, database, "accounts"))
    append(accounts, table)
    migrate_table(spark, table, file_format, list(partition_by))
    return spark.table(table)
