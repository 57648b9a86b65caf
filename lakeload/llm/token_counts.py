"""Token counts of whole texts.

Each task cuts its Arrow batches into groups of about equal bytes, encodes a group at once
and returns lengths only; ids never leave the encoder. Long texts are split at boundaries
that no token crosses (see ``encoding``) and their parts are summed, so the counts are those
of the whole text. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.encoding import SAFE_SPACE, Encoder, balanced, tokenizer_file

#: Bytes of text that a task encodes at a time.
GROUP_BYTES = 4_000_000
#: Longer texts are encoded in parts of about so many characters.
PART_CHARACTERS = 500_000


def parts(text: str, most: int = PART_CHARACTERS) -> Iterator[str]:
    """The text in parts of about ``most`` characters, cut only where no token crosses."""
    start = 0
    while len(text) - start > most and (space := SAFE_SPACE.search(text, start + most)):
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key, n_bytes, n_tokens``, one for each row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens; null and repeated keys keep their rows.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in balanced(batches, "text", GROUP_BYTES):
            texts = batch.column("text")
            lengths = [sum(map(len, encoder.encode(list(parts(t)) if encoder.splits_at_spaces else [t])))
                       for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(count, schema).withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))
