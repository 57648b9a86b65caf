"""Stream maps: per-stream filter, derive, keep, drop and rename, and whole-stream maps.

A stream map is a JSON object from stream name to either NULL (drop the stream) or a map
with optional ``source`` (copy another stream), ``filter`` (Spark SQL predicate; NULL
drops the row), ``derive`` (name to Spark SQL expression), ``keep``, ``drop`` and
``rename``. The order is filter, derive, then keep, drop and rename; expressions see
the input row. Expressions are Spark SQL, evaluated in the JVM, never Python ``eval``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sinks.tables import quote


def parse_maps(text: str | None) -> dict:
    return json.loads(text) if text else {}


def apply_map(df: DataFrame, spec: Mapping | None) -> DataFrame:
    """Apply one stream's map to its records (names are matched exactly)."""
    if not spec:
        return df
    if spec.get("filter"):
        df = df.where(F.coalesce(F.expr(spec["filter"]), F.lit(False)))
    derive = spec.get("derive") or {}
    if derive:
        df = df.withColumns({k: F.expr(v) for k, v in derive.items()})
    keep = spec.get("keep")
    if keep:
        missing = [k for k in keep if k not in df.columns]
        if missing:
            raise ValueError(f"keep names unknown field(s) {missing}")
        df = df.select(*[quote(k) for k in keep])
    drop = spec.get("drop") or []
    if drop:
        df = df.drop(*[c for c in drop if c in df.columns])
    rename = spec.get("rename") or {}
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    return df


def map_streams(streams: Mapping[str, DataFrame], maps: Mapping) -> dict[str, DataFrame]:
    """Apply whole-stream maps: NULL drops a stream, ``source`` adds a copy of another one.

    Streams not named in ``maps`` pass unchanged. Every output is a lazy DataFrame over
    the same source, so copies cost no extra scan until they are written.
    """
    out: dict[str, DataFrame] = {}
    for name, df in streams.items():
        if name in maps and maps[name] is None:
            continue
        spec = maps.get(name)
        if spec and spec.get("source") and spec["source"] != name:
            continue
        out[name] = apply_map(df, spec)
    for name, spec in maps.items():
        if spec and spec.get("source") and spec["source"] != name and spec["source"] in streams:
            out[name] = apply_map(streams[spec["source"]], spec)
    return out


def fan_in(frames: list[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Land several streams in one table: union by column name, NULL for missing columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out
