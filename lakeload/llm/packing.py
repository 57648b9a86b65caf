"""Concatenate-and-cut packing: all documents form one run of tokens, cut into equal windows.

First pass: each task encodes its documents, numbers their tokens from the start of its
partition and writes them. A prefix sum over the partitions' totals (one row for each
partition) then gives every document its place in the whole run. Second pass: each task cuts
its documents where windows end. Windows that lie inside one partition are whole there; only
the records of windows that span partitions need to meet, when sequences are assembled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from lakeload.llm.encoding import tokenizer_file
from lakeload.llm.storage import Workspace
from lakeload.llm.token_table import encoded, stored_type, texts

#: Pieces that a task returns at a time.
PIECES = 2_000


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
         key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a window.

    Columns: ``key``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``boundary``
    (the window spans partitions), and ``ids`` as an array if ``with_ids``.

    Every document is closed by ``end_id``, so null and empty texts give one token. Repeated
    keys are packed as separate documents. Only the last sequence is shorter than ``window``.
    An empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    stored_as = stored_type(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0
        for keys, ids in encoded(batches, tokenizer, end_id, stored_as):
            counts = np.array([len(x) for x in ids], np.int64)
            before = done + np.cumsum(counts) - counts
            done += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.full(len(ids), part, np.int32)), pa.array(before), pa.array(counts), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["key", "part", "before", "doc_tokens", "ids"])

    tokens = Workspace(spark).save(
        texts(docs, key, text).mapInArrow(encode, f"key {kind}, part int, before long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    ordered = Window.orderBy("part")
    places = totals.select(
        "part", "total", (F.sum("total").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc, first, base, total, stored in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(stored, stored_as).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, window)
                    piece = ids[start:start + window - offset]
                    spans = sequence * window < base or (sequence + 1) * window > base + total
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), sequence, offset, spans,
                                 *([piece.astype(np.int32)] if with_ids else [])))
                    start += len(piece)
                    if len(rows) >= PIECES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "boundary", *(["ids"] if with_ids else [])]
    out = (f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, boundary boolean"
           + ", ids array<int>" * with_ids)
    types = to_arrow_schema(T.StructType.fromDDL(out)).types
    placed = tokens.join(F.broadcast(places), "part")  # one row for each partition of the first pass
    return (placed.select("key", (F.col("base") + F.col("before")).alias("first"), "base", "total", "ids")
            .mapInArrow(cut, out).withColumnRenamed("key", key))


def sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Whole sequences of packed pieces: ``sequence_id``, ``keys`` and ``ids`` in order.

    A sequence has at most one window of tokens, so its group is bounded.
    """
    part = F.struct("offset", F.col(key).alias("key"), "ids")
    return (pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.col("parts.key").alias("keys"), F.flatten("parts.ids").alias("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row for each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)
