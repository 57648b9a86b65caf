"""Best-fit-decreasing packing of token ids into fixed-width rows, ready for training.

Each task encodes its documents, splits those longer than a row, and packs a bounded block of
pieces at a time: longest piece first, each into the fullest row that still has room for it.
A segment tree over the capacities finds that row in logarithmic time. Blocks are
independent, so nothing is shuffled and a lost task repeats only its own input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lakeload.llm.encoding import tokenizer_file
from lakeload.llm.token_table import encoded, stored_type, texts

#: Tokens that a task packs at a time.
BLOCK_TOKENS = 4_000_000


class RoomIndex:
    """Open rows by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._held = [0] * (2 * self._leaves)  # rows below each node of the tree
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, count: int) -> None:
        node = room + self._leaves
        while node:
            self._held[node] += count
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the least room of at least ``need``, if any."""
        node = need + self._leaves
        while not self._held[node]:
            while node & 1:  # a right child: nothing more to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._held[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._rows[room].pop(), room


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Positions in ``lengths`` (each from 1 to ``width``) by row, best fit, longest first."""
    rows: list[list[int]] = []
    index = RoomIndex(width)
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        row, room = index.take(lengths[k]) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        index.put(row, room - lengths[k])
    return rows


def pack_best_fit(docs: DataFrame, tokenizer: str, width: int = 2048, end_id: int = 1,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of a packed id matrix with what attention and position encoding need.

    Columns: ``row_id``; ``keys`` and ``starts`` (each segment's document, and the document's
    tokens before it); ``segment_ends`` (cumulative lengths, from 0); ``ids`` and
    ``positions`` (``width`` little-endian unsigned numbers each, of 16 bits, or of 32 if the vocabulary or
    ``width`` needs them; positions start again at 0 with every segment; the padding after the
    last segment is 0 in both).

    Every document is closed by ``end_id``, so null and empty texts take one token; longer
    documents than ``width`` are cut, losing nothing. Repeated keys are separate documents;
    an empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    stored = max(stored_type(tokenizer, end_id), np.dtype("<u2" if width <= 1 << 16 else "<u4"), key=lambda t: t.itemsize)
    key_type = to_arrow_type(docs.schema[key].dataType)

    def emit(block: list[tuple[object, int, np.ndarray]], first: int) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(6)]
        for n, row in enumerate(best_fit([len(ids) for *_, ids in block], width)):
            pieces = [block[k] for k in row]
            ends = np.cumsum([0, *(len(ids) for *_, ids in pieces)]).astype(np.int32)
            matrix = np.zeros((2, width), stored)
            for a, b, (_, _, ids) in zip(ends, ends[1:], pieces, strict=False):
                matrix[0, a:b], matrix[1, a:b] = ids, np.arange(b - a)
            values = (first + n, [p[0] for p in pieces], [p[1] for p in pieces], ends, matrix[0].tobytes(), matrix[1].tobytes())
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(key_type)), pa.array(columns[2], pa.list_(pa.int64())),
             pa.array(columns[3], pa.list_(pa.int32())), pa.array(columns[4], pa.binary()), pa.array(columns[5], pa.binary())],
            names=["row_id", "keys", "starts", "segment_ends", "ids", "positions"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row_id = TaskContext.get().partitionId() << 33
        block: list[tuple[object, int, np.ndarray]] = []
        held = 0
        for keys, found in encoded(batches, tokenizer, end_id, stored):
            for doc, ids in zip(keys.to_pylist(), found, strict=True):
                for start in range(0, len(ids), width):
                    block.append((doc, start, ids[start:start + width]))
                    held += len(block[-1][2])
                    if held >= BLOCK_TOKENS:
                        yield (rows := emit(block, row_id))
                        row_id, block, held = row_id + rows.num_rows, [], 0
        if block:
            yield emit(block, row_id)

    return texts(docs, key, text).mapInArrow(
        pack, f"row_id long, keys array<{kind}>, starts array<long>, segment_ends array<int>, ids binary, positions binary")


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_best_fit(docs, tokenizer_file("byte_bpe_50k.json"))
