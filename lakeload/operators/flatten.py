"""Record flattening: lift nested object fields to top-level columns.

Each struct column ``c`` is replaced, in place, by one column ``c__f`` per field ``f``,
level by level down to ``max_depth`` levels (``None`` for no limit). A struct left below
the limit becomes its JSON text. Arrays are never exploded, so the row count is
unchanged; a NULL parent gives NULL leaves. All of it is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "__"


def _flatten(col: Column, name: str, dtype: T.DataType, depth: int, max_depth: int | None) -> list[Column]:
    if isinstance(dtype, T.StructType) and (max_depth is None or depth < max_depth):
        out = []
        for f in dtype.fields:
            out.extend(_flatten(col.getField(f.name), f"{name}{SEP}{f.name}", f.dataType, depth + 1, max_depth))
        return out
    if isinstance(dtype, T.StructType):
        return [F.to_json(col, {"ignoreNullFields": "false"}).alias(name)]
    return [col.alias(name)]


def flatten(df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Flatten struct columns to ``max_depth`` levels (``None``: until none remain)."""
    if max_depth == 0:
        return df
    cols = []
    for f in df.schema.fields:
        cols.extend(_flatten(df[f"`{f.name}`"], f.name, f.dataType, 0, max_depth))
    return df.select(*cols)
