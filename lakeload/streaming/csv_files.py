"""CSV exports loaded file by file as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.csv_loads import SHIPMENT_COLUMNS, malformed, well_formed
from lakeload.plans.landing import put
from lakeload.sinks.tables import ensure_checkpoint_dir
from lakeload.sources.csv_export import records, with_headers

REJECTED = "malformed_shipments"


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files (``value``, ``file``) as numbered physical lines."""
    return files.select("file", F.posexplode(F.split("value", "\n")).alias("at", "text")).select("file", (F.col("at") + 1).cast("long").alias("line_no"), "text")


def ingest_shipments(spark: SparkSession, files: str, database: str, progress: str, bytes_per_batch: int = 2**28) -> None:
    """Load every CSV file below ``files`` that no earlier run loaded, each by its own header.

    Records may span lines, so a file is read as a whole by one task and must land complete. Well-formed
    records go to table ``shipments`` by depot, others to ``malformed_shipments``. ``progress`` keeps the
    place; a micro-batch repeated after a stop replaces its rows. Files are taken in order of arrival, as
    many in a micro-batch as ``bytes_per_batch`` holds: exports are often small, and each micro-batch has a fixed cost.
    """
    ensure_checkpoint_dir(spark)
    arriving = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
                .option("maxBytesPerTrigger", bytes_per_batch).load(files).select("value", F.col("_metadata.file_path").alias("file")))

    def load(batch: DataFrame, number: int) -> None:
        data = with_headers(records(file_lines(batch))).checkpoint(eager=True)
        put(well_formed(data).select(*SHIPMENT_COLUMNS), database, "shipments", ["depot"], number)
        put(malformed(data), database, REJECTED, None, number)

    arriving.writeStream.foreachBatch(load).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()
