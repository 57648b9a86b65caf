"""Partition transforms: identity, years/months/days/hours, bucket(n, c), truncate(w, c).

Parquet tables cannot hide a transform inside the partition spec, so each transform adds
a derived column named ``<source>_<unit>`` (``placed_at_day``, ``account_id_bucket``,
``sku_trunc``) that the table is partitioned by. Time units count whole units since
1970-01-01T00:00:00Z, rounded down, in UTC whatever the session time zone. Buckets are
Murmur3 x86 32-bit hashes with seed 0, as the table format specifies: integers hashed as
their 8-byte little-endian value, strings as their UTF-8 bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.names import clean_name

_SPEC = re.compile(r"^\s*(years|months|days|hours|bucket|truncate)\s*\((.*)\)\s*$", re.IGNORECASE)
_SUFFIX = {"years": "year", "months": "month", "days": "day", "hours": "hour", "bucket": "bucket", "truncate": "trunc"}
#: What the names of derived partition columns end in, after the column that they come from.
DERIVED = (*_SUFFIX.values(), "key", "trunc_key")

# Spark's hash(a, b) is Murmur3 chained from seed 42; this int hashes to 0 from seed 42,
# so hash(this, v) is Murmur3 of v from seed 0.
_SEED_ZERO_PREFIX = -1693959553


@dataclass(frozen=True)
class PartitionSpec:
    """One entry of a partition spec as users write it."""

    transform: str | None  # None for identity
    source: str  # column as written (raw or clean spelling)
    param: int | None = None

    @property
    def column(self) -> str:
        """The partition column this spec produces."""
        if self.transform is None:
            return clean_name(self.source)
        return f"{clean_name(self.source)}_{_SUFFIX[self.transform]}"


def parse_spec(text: str) -> PartitionSpec:
    m = _SPEC.match(text)
    if not m:
        return PartitionSpec(None, text.strip())
    kind, args = m.group(1).lower(), [a.strip() for a in m.group(2).split(",")]
    if kind in ("bucket", "truncate"):
        return PartitionSpec(kind, ",".join(args[1:]).strip(), int(args[0]))
    return PartitionSpec(kind, args[0])


def resolve_source(spec: PartitionSpec, columns: list[str]) -> str | None:
    """The batch column a spec refers to, by raw or clean spelling; None when absent."""
    if spec.source in columns:
        return spec.source
    clean = clean_name(spec.source)
    for c in columns:
        if c == clean or clean_name(c) == clean:
            return c
    return None


def _utc_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def years(ts: Column) -> Column:
    d = F.date_from_unix_date(F.floor(_utc_micros(ts) / 86_400_000_000).cast("int"))
    return (F.year(d) - 1970).cast("int")


def months(ts: Column) -> Column:
    d = F.date_from_unix_date(F.floor(_utc_micros(ts) / 86_400_000_000).cast("int"))
    return ((F.year(d) - 1970) * 12 + F.month(d) - 1).cast("int")


def days(ts: Column) -> Column:
    return F.floor(_utc_micros(ts) / 86_400_000_000).cast("int")


def hours(ts: Column) -> Column:
    return F.floor(_utc_micros(ts) / 3_600_000_000).cast("int")


def _murmur3_bytes(data: bytes) -> int:
    """Murmur3 x86 32-bit, seed 0, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = 0
    n = len(data)
    body = n - n % 4
    for k in np.frombuffer(data[:body], dtype="<u4").tolist():
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[body:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def murmur3_string(s: Column) -> Column:
    """Murmur3 (seed 0) of a string's UTF-8 bytes, via an Arrow-batched helper."""

    @F.pandas_udf(T.IntegerType())
    def _hash(v: pd.Series) -> pd.Series:
        return v.map(lambda x: None if x is None else _murmur3_bytes(x.encode("utf-8"))).astype("Int32")

    return _hash(s)


def murmur3_long(v: Column) -> Column:
    """Murmur3 (seed 0) of an integer's 8-byte little-endian value, in the JVM."""
    return F.hash(F.lit(_SEED_ZERO_PREFIX).cast("int"), v.cast("long"))


def bucket(n: int, v: Column, dtype: T.DataType) -> Column:
    h = murmur3_string(v) if isinstance(dtype, T.StringType) else murmur3_long(v)
    return F.when(v.isNotNull(), F.pmod(h.bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(n))).cast("int")


def truncate(w: int, v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.substring(v, 1, w)
    return v - F.pmod(v, F.lit(w).cast(dtype))


def transform_column(spec: PartitionSpec, df: DataFrame, source: str) -> Column:
    c = df[f"`{source}`"]
    dtype = df.schema[source].dataType
    if spec.transform is None:
        return c
    if spec.transform == "years":
        return years(c)
    if spec.transform == "months":
        return months(c)
    if spec.transform == "days":
        return days(c)
    if spec.transform == "hours":
        return hours(c)
    if spec.transform == "bucket":
        return bucket(spec.param, c, dtype)
    return truncate(spec.param, c, dtype)


def exact_key(value: Column) -> Column:
    """Text as a partition value that tells an empty string from NULL, which partition folders don't."""
    return F.concat(F.lit("="), value)


def from_exact_key(key: Column) -> Column:
    """The text behind an exact key."""
    return F.substr(key, F.lit(2))


class UnknownPartitionColumn(ValueError):
    """A partition spec names a column the batch does not have."""


def add_partition_columns(df: DataFrame, specs: list[str], exact: bool = False) -> tuple[DataFrame, list[str]]:
    """Add the derived columns of a partition spec; return the frame and partition columns.

    With ``exact``, partitions by text are named by its :func:`exact_key`, in a column that ends in ``_key``.
    """
    parts = []
    for text in specs or []:
        spec = parse_spec(text)
        source = resolve_source(spec, df.columns)
        if source is None:
            raise UnknownPartitionColumn(f"partition spec {text!r} names a column the batch lacks")
        column, value = spec.column, transform_column(spec, df, source)
        if exact and spec.transform in (None, "truncate") and isinstance(df.schema[source].dataType, T.StringType):
            column, value = f"{column}_key", exact_key(value)
        elif spec.transform is None:
            parts.append(source)
            continue
        df = df.withColumn(column, value)
        parts.append(column)
    return df, parts
