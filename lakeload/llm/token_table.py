"""Documents as packed token ids, in the form that the packing operations share."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.encoding import Encoder, balanced

#: Bytes of text that a task encodes at a time.
GROUP_BYTES = 2_000_000


def stored_type(tokenizer: str, end_id: int) -> np.dtype:
    """How ids are kept: as little-endian unsigned numbers of 16 bits if all ids of the vocabulary fit, else of 32."""
    with open(tokenizer, encoding="utf-8") as f:
        settings = json.load(f)
    ids = [*settings["model"]["vocab"].values(), *(t["id"] for t in settings.get("added_tokens") or []), end_id]
    return np.dtype("<u2" if max(ids) <= np.iinfo(np.uint16).max else "<u4")


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, stored: np.dtype) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Batches of ``key, text`` as keys and stored ids, each document closed by ``end_id``."""
    encoder = Encoder(tokenizer)
    for batch in balanced(batches, "text", GROUP_BYTES):
        ids = encoder.encode(batch.column("text").to_pylist())
        yield batch.column("key"), [np.append(x, np.uint32(end_id)).astype(stored) for x in ids]


def texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The two columns that encoding reads; a null text is an empty one."""
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
