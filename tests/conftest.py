import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="lakeload-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.session.timeZone", "America/New_York")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def feed_frame(spark, lines, feed="landing/tap-x/2026-09-01/run-1.jsonl", landed="2026-09-02 00:00:00"):
    """A feed_lines-shaped DataFrame from literal lines (line numbers from 1)."""
    rows = [(feed, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed string, line_no long, line string")
    from pyspark.sql import functions as F

    return df.withColumn("landed_at", F.to_utc_timestamp(F.lit(landed), "UTC")).select("feed", "line_no", "landed_at", "line")
