"""Intermediate results written once to the shared work folder and read back.

A written table survives lost executors and cuts the plan, so later steps neither recompute
nor re-plan what came before. Tables go to the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession) -> str:
    """The session's shared folder; a temporary one only in local sessions that name none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="lakeload-llm-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{work_folder(spark)}/{name}-{uuid.uuid4().hex}"


class Workspace:
    """Saves tables for one job and removes those that it no longer needs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once; the returned table reads the written copy."""
        path = new_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def remove(self, saved: DataFrame) -> None:
        """Delete a table that this workspace wrote and that nothing reads any more."""
        _, path = self._paths.pop(id(saved))
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
