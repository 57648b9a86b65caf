"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the Spark session, the documents that the step
before kept, and the folder of the source tables; ``run`` writes every step's result to the
shared work folder and reads it again for the next, so lost executors never repeat an earlier step.
A new run starts with the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.encoding import tokenizer_file
from lakeload.llm.minmax_dedup import keep_one_of_each
from lakeload.llm.packing import pack
from lakeload.llm.pii import mask_personal_data
from lakeload.llm.quality_rules import keep_good
from lakeload.llm.storage import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: 80 % of all 5-word shingles in common."""
    return keep_one_of_each(docs, percent=80, words=5)


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data; ``n_chars`` follows the text."""
    out = mask_personal_data(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of 2,048-token sequences with their ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = Workspace(spark)
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
