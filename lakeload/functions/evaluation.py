"""Columns whose expressions run once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    The planner copies a projected expression into every later filter that uses it, so a parse
    behind three conditions would run three times. The output of a one-row generator stays put.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
