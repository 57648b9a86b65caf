"""Jobs over exported CSV files: load them by depot, quarantine malformed records, type, total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.common import ensure_checkpoint_dir
from lakeload.plans.loads import write_table
from lakeload.sinks.tables import new_database, quote, read_back
from lakeload.sources.csv_export import records, with_headers
from lakeload.sources.messages import read_table

SHIPMENT_COLUMNS = ["ship_date", "depot", "carrier", "sku", "units", "unit_price", "line_total", "note"]


def _data(spark: SparkSession, folder: str) -> DataFrame:
    return with_headers(records(read_table(spark, folder, "csv_lines")))


def well_formed(data: DataFrame, columns: list[str] = SHIPMENT_COLUMNS) -> DataFrame:
    """Records with exactly as many fields as their header, as string columns found by header name."""
    ok = data.where(F.size("fields") == F.size("header"))
    return ok.select("file", "record_no", *[F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns])


def malformed(data: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, with where they start."""
    return (data.where(F.size("fields") != F.size("header"))
            .select("file", "record_no", "first_line_no", F.size("fields").cast("int").alias("fields")))


def csv_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All exports' records whose field count differs from their header's."""
    return malformed(_data(spark, folder))


def load_shipments(data: DataFrame, database: str) -> None:
    """Append well-formed records to table ``shipments``, by depot, and list the others in ``malformed_shipments``."""
    ensure_checkpoint_dir(data.sparkSession)
    data = data.checkpoint(eager=True)
    write_table(well_formed(data).select(*SHIPMENT_COLUMNS), "shipments", ["depot"], database)
    write_table(malformed(data), "malformed_shipments", [], database)


def load_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments exports loaded into a table partitioned by depot, values kept as strings."""
    database, _ = new_database(spark)
    load_shipments(_data(spark, folder), database)
    return read_back(spark, f"`{database}`.`shipments`", SHIPMENT_COLUMNS)


def typed_shipments(rows: DataFrame) -> DataFrame:
    """Shipment strings typed by stream-map style expressions: date, units, exact money."""
    def money(c):
        s = F.regexp_replace(F.trim(F.col(c)), ",", "")
        return F.when(s.rlike(r"^-?\d+(\.\d{1,2})?$"), s.try_cast("decimal(18,2)"))

    d = F.trim(F.col("ship_date"))
    u = F.trim(F.col("units"))
    return rows.select(
        "file",
        F.when(d.rlike(r"^[1-9]\d?/[1-9]\d?/\d{4}$"), F.try_to_timestamp(d, F.lit("M/d/yyyy")).cast("date")).alias("ship_date"),
        F.trim("depot").alias("depot"), F.trim("carrier").alias("carrier"), F.trim("sku").alias("sku"),
        F.when(u.rlike(r"^\d+$"), u.try_cast("bigint")).alias("units"),
        money("unit_price").alias("unit_price"), money("line_total").alias("line_total"), "note")


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    """All well-formed shipments, typed."""
    return typed_shipments(well_formed(_data(spark, folder)))


def csv_typed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The typed shipments as a report."""
    return shipments(spark, folder)


def csv_depot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per depot: records, total units and exact total value."""
    t = typed_shipments(well_formed(_data(spark, folder)))
    return t.groupBy("depot").agg(F.count(F.lit(1)).alias("rows"), F.sum("units").cast("long").alias("units"),
                                  F.sum("line_total").cast("decimal(18,2)").alias("line_total"))


def csv_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data records repeated within an export: first position and number of copies."""
    w = well_formed(_data(spark, folder))
    return (w.groupBy("file", *[quote(c) for c in SHIPMENT_COLUMNS])
             .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") >= 2)
             .select("file", "first_record_no", "copies"))
