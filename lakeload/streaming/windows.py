"""Page views by hour, counted while they land; views that come too late are dropped.

Each landing is first reduced to one row for every hour in it, with its latest view. All views of
an hour in one landing are late or none is, so the stream of these few rows counts exactly like one of all
views. Many landings share a file and so a micro-batch, yet each is late or not as if it had come alone: its rows carry
the latest view of the file's earlier landings, and the watermark stands for the files before. Spark
keeps the open hours in its state store and hands an hour on once, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.plans.common import Feed
from lakeload.plans.landing import put, table_name
from lakeload.sinks.tables import BATCH, ensure_checkpoint_dir, new_database, new_folder, refresh

HOURLY = "landed_at timestamp, viewed_at timestamp, views long, latest_before timestamp"


def hourly_views(feed: Feed) -> DataFrame:
    """Per landing and hour of view: the latest valid view and how many there are."""
    hour = F.floor(F.unix_micros("viewed_at") / 3_600_000_000)
    views = feed.stream("page_views").where(F.col("valid") & F.col("viewed_at").isNotNull())
    return views.groupBy("landed_at", hour).agg(F.max("viewed_at").alias("viewed_at"), F.count("*").alias("views")).select("landed_at", "viewed_at", "views")


def land_in_order(hourly: DataFrame, folder: str, landings: int = 2000) -> None:
    """Write the rows of every so many landings as the next file of ``folder``. They are few, however large a landing was.

    The stream reads files by their times, which the file system must keep to the millisecond.
    """
    ensure_checkpoint_dir(hourly.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    at = F.unix_micros("landed_at")
    times = [r[0] for r in hourly.select(at.alias("at")).distinct().orderBy("at").collect()]
    earlier = Window.orderBy(at).rangeBetween(Window.unboundedPreceding, -1)  # within one file
    for k in range(0, len(times), landings):
        rows = hourly.where(at.between(times[k], times[k:k + landings][-1]))
        rows.withColumn("latest_before", F.max("viewed_at").over(earlier)).coalesce(1).write.mode("append").parquet(folder)


def count_views(spark: SparkSession, landed: str, database: str, progress: str, lateness: str = "2 hours") -> None:
    """Count all landings in ``landed`` that came since the last run, a file at a time.

    Table ``view_counts`` takes every hour once it can't change any more. A run that is repeated
    after a stop replaces what it wrote.
    """
    own = spark.newSession()  # settings for this stream only
    own.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")  # drop by this batch's watermark, not by the one before
    own.conf.set("spark.sql.shuffle.partitions", "2")  # open hours are few
    own.conf.set("spark.sql.session.timeZone", "UTC")  # hours and days of equal length
    lines = own.readStream.schema(HOURLY).option("maxFilesPerTrigger", 1).parquet(landed)
    in_time = F.expr(f"latest_before IS NULL OR date_trunc('HOUR', viewed_at) + INTERVAL 1 HOUR > latest_before - INTERVAL '{lateness}'")
    hours = lines.withWatermark("viewed_at", lateness).where(in_time).groupBy(F.window("viewed_at", "1 hour").alias("hour")).agg(F.sum("views").alias("views"))

    def write(closed: DataFrame, number: int) -> None:
        if number == 0 or not closed.isEmpty():
            put(closed.select("hour.start", "hour.end", "views"), database, "view_counts", None, number)

    hours.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()


def view_counts(spark: SparkSession, database: str, progress: str) -> DataFrame:
    """All hours with their counts so far: closed ones from the table, open ones from the stream's state."""
    name = table_name(database, "view_counts")
    refresh(spark, name)
    state = spark.read.format("statestore").load(progress)
    hour, views = (F.col(c)[state.schema[c].dataType.names[0]] for c in ("key", "value"))
    still_open = state.select(hour["start"].alias("start"), hour["end"].alias("end"), views.alias("views"))
    return spark.table(name).drop(BATCH).unionByName(still_open).select(F.col("start").alias("window_start"), F.col("end").alias("window_end"), "views")


def stream_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per hour, counted landing by landing with a watermark of two hours."""
    database, location = new_database(spark)
    feed, landed = Feed(spark, folder), new_folder(spark, "hourly-views")
    if "page_views" in feed.catalog.versions:
        land_in_order(hourly_views(feed), landed)
    spark.createDataFrame([], HOURLY).coalesce(1).write.mode("append").parquet(landed)  # the folder exists without landings, too
    count_views(spark, landed, database, f"{location}/_progress")
    return view_counts(spark, database, f"{location}/_progress")
