"""Catalog tables written with Spark's file data sources, Parquet by default.

Tables are external (explicit path) tables in the session catalog, created on first use
from a batch's schema and appended to afterwards. A later batch is conformed to the
table by column name before it is written: columns may be reordered, missing columns are
filled with NULL, lossless widenings are cast; an extra column or a lossy cast is
rejected, naming the column, and the table is left unchanged.

All paths live under the shared work folder the cluster names in ``spark.checkpoint.dir``
(set by the caller; a local session without one gets a temporary folder, a cluster's
session an error).
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def work_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="lakeload-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder (``spark.checkpoint.dir``) the context's one."""
    folder = work_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def new_database(spark: SparkSession, prefix: str = "lakeload") -> tuple[str, str]:
    """Create a fresh database (name, location) under the work folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{work_folder(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name, location


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no other run uses."""
    return f"{work_folder(spark)}/{name}-{uuid.uuid4().hex}"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_path(spark: SparkSession, database: str, table: str) -> str:
    return f"{work_folder(spark)}/{database}.db/{table}"


@dataclass(frozen=True)
class Destination:
    """Where a load puts its tables: catalog, database, folder and file format, all of the user's choice.

    ``names`` maps streams to table names. Other streams get their own name with ``_`` for characters that
    table names can't have; names that would then clash, ignoring case, end in a hash of the stream's
    name. Without ``path``, tables lie where their database does.
    """

    database: str
    catalog: str = "spark_catalog"
    path: str | None = None
    file_format: str = "parquet"
    names: Mapping[str, str] = field(default_factory=dict)

    def full_name(self, table: str) -> str:
        return ".".join(map(quote, (self.catalog, self.database, table)))

    def tables(self, streams: list[str], taken: tuple[str, ...] = ()) -> dict[str, str]:
        """The table name of each stream; none is one of ``taken``."""
        plain = {s: self.names.get(s) or re.sub(r"\W", "_", s, flags=re.ASCII) or "_" for s in streams}
        used = [n.lower() for n in plain.values()] + [n.lower() for n in taken]
        clash = {s for s, n in plain.items() if s not in self.names and (used.count(n.lower()) > 1 or (n != s and not re.fullmatch(r"\w+", s, re.ASCII)))}
        return {s: f"{n}_{uuid.uuid5(uuid.NAMESPACE_URL, s).hex[:8]}" if s in clash else n for s, n in plain.items()}

    def put(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table, created if absent."""
        path = f"{self.path.rstrip('/')}/{table}" if self.path else None
        ensure_table(rows, self.full_name(table), [], path, self.file_format)
        append(rows, self.full_name(table))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def ensure_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                 path: str | None = None, file_format: str = "parquet") -> bool:
    """Create ``table`` with ``df``'s schema (no rows) unless it exists. Returns True if created.

    An existing table keeps its schema and partitioning; a different requested spec is
    logged as a warning and ignored.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        existing = partition_columns(spark, table)
        if partition_by is not None and existing != list(partition_by):
            log.warning("table %s exists partitioned by %s; ignoring requested %s", table, existing, partition_by)
        return False
    partition_by = list(partition_by or [])
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition column(s) {missing} not in the batch's columns {df.columns}")
    if partition_by and len(partition_by) == len(df.columns):
        raise ValueError("a table cannot be partitioned by all of its columns")
    w = spark.createDataFrame([], df.schema).write.format(file_format).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)
    return True


_WIDEN = {
    ("int", "bigint"), ("smallint", "bigint"), ("tinyint", "bigint"), ("smallint", "int"), ("tinyint", "int"),
    ("tinyint", "smallint"), ("float", "double"), ("int", "double"), ("bigint", "double"),
    ("bigint", "decimal(38,18)"), ("int", "decimal(38,18)"), ("date", "timestamp"),
}


def widens(src: T.DataType, dst: T.DataType) -> bool:
    """Whether values of ``src`` convert to ``dst`` without loss."""
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        dst_fields = {f.name: f.dataType for f in dst.fields}
        return all(f.name in dst_fields and widens(f.dataType, dst_fields[f.name]) for f in src.fields)
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return widens(src.elementType, dst.elementType)
    if isinstance(src, T.MapType) and isinstance(dst, T.MapType):
        return widens(src.keyType, dst.keyType) and widens(src.valueType, dst.valueType)
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return (dst.precision - dst.scale) >= (src.precision - src.scale) and dst.scale >= src.scale
    return (src.simpleString(), dst.simpleString()) in _WIDEN


class ConformError(ValueError):
    """A batch cannot be appended to a table without losing or inventing columns."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a batch to a table schema by column name (case-insensitive), in table order."""
    by_lower = {c.lower(): c for c in df.columns}
    wanted = {f.name.lower() for f in schema.fields}
    extra = sorted(c for c in df.columns if c.lower() not in wanted)
    if extra:
        raise ConformError(f"extra: {extra[0]}")
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        st = df.schema[src].dataType
        if not widens(st, f.dataType):
            raise ConformError(f"type: {f.name}")
        cols.append(df[quote(src)].cast(f.dataType).alias(f.name) if st != f.dataType else df[quote(src)].alias(f.name))
    return df.select(*cols)


def append(df: DataFrame, table: str) -> None:
    """Conform ``df`` to ``table`` and append it in one write; existing rows and repeats stay.

    Rows are gathered by partition first, split where one is large, so that many tasks do not
    each leave a small file in every partition.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    conformed = conform(df, target)
    if parts := partition_columns(spark, table):
        conformed = conformed.hint("rebalance", *[F.col(quote(c)) for c in parts])
    conformed.write.insertInto(table, overwrite=False)


BATCH = "_batch"


def replace_batch(df: DataFrame, table: str, partition_by: list[str], path: str, batch: int) -> None:
    """Write a numbered batch in place of all that the same batch wrote before; other batches stay."""
    spark = df.sparkSession
    ensure_table(df.withColumn(BATCH, F.lit(batch).cast("long")), table, [BATCH, *partition_by], path)
    target = spark.table(table).drop(BATCH).schema
    rows = conform(df, target)
    if partition_by:
        rows = rows.hint("rebalance", *[F.col(quote(c)) for c in partition_by])
    # The fixed leading partition limits the overwrite to this batch, whatever the session's overwrite mode.
    spec = ", ".join([f"{BATCH} = {int(batch)}", *map(quote, partition_by)])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {{rows}}", rows=rows)


def replace_rows(df: DataFrame, table: str) -> None:
    """Put ``df`` in place of all rows of an unpartitioned table, which ``df`` may read itself.

    The rows go to a new folder, and the table moves there once they are complete: a write that
    fails leaves the table as it was.
    """
    spark = df.sparkSession
    path = new_folder(spark, "rows")
    conform(df, spark.table(table).schema).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    refresh(spark, table)


SOURCE_GROUP = "_source_group"
SOURCE_GROUPS = 64


def replace_sources(df: DataFrame, sources: DataFrame, source: str, table: str, path: str) -> None:
    """Put ``df`` in place of the earlier rows of ``sources``, a table of the loaded files' names in column ``source``.

    Files share a fixed number of partitions by their names' hashes, and only partitions that hold
    a loaded file are written anew. A file without rows in ``df`` loses those that it had.
    """
    spark = df.sparkSession
    group = F.pmod(F.xxhash64(source), F.lit(SOURCE_GROUPS)).cast("int")
    rows = df.withColumn(SOURCE_GROUP, group)
    ensure_table(rows, table, [SOURCE_GROUP], path)
    loaded = sources.select(source).distinct()
    touched = [r[0] for r in loaded.select(group).distinct().collect()]  # at most SOURCE_GROUPS numbers
    kept = spark.table(table).where(F.col(SOURCE_GROUP).isin(touched)).join(loaded, source, "left_anti")
    # A table cannot be written by a plan that reads it.
    rows = conform(kept.unionByName(rows), spark.table(table).schema).checkpoint(eager=True)
    (rows.hint("rebalance", F.col(SOURCE_GROUP)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SOURCE_GROUP).parquet(path))
    filled = {r[0] for r in rows.select(SOURCE_GROUP).distinct().collect()}
    for emptied in sorted(set(touched) - filled):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({SOURCE_GROUP} = {emptied}) SELECT * FROM {{none}}",
                  none=rows.drop(SOURCE_GROUP).limit(0))
    spark.catalog.recoverPartitions(table)
    refresh(spark, table)


def refresh(spark: SparkSession, table: str) -> None:
    """Drop cached metadata and file listings so other writers' rows become visible."""
    spark.catalog.refreshTable(table)


def read_back(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Read a table with its columns in the given order (partition columns move last on disk)."""
    return spark.table(table).select(*[quote(c) for c in columns])
