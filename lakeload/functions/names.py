"""Column-name cleaning.

A loaded column name is the record field name with every maximal run of white space
(Unicode white space, the no-break space included), dots and commas replaced by a single
underscore. Case and every other character are kept, so cleaning is idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's str-mode \s covers Unicode white space, including U+00A0.
_RUN = re.compile(r"[\s.,]+")
# Java's \s needs UNICODE_CHARACTER_CLASS to match the no-break space.
_RUN_JAVA = r"(?U)[\s.,]+"


def clean_name(name: str) -> str:
    """Clean one field name (driver side, for schemas and column lists)."""
    return _RUN.sub("_", name)


def clean_name_col(name: Column) -> Column:
    """Clean a column of field names (executor side, for names that are data)."""
    return F.regexp_replace(name, _RUN_JAVA, "_")


class NameCollisionError(ValueError):
    """Two distinct field names clean to the same column name (ignoring case)."""


def check_collisions(names: list[str]) -> dict[str, str]:
    """Map raw to clean names; raise naming both fields when two collide ignoring case."""
    seen: dict[str, str] = {}
    mapping: dict[str, str] = {}
    for raw in names:
        clean = clean_name(raw)
        key = clean.lower()
        if key in seen and seen[key] != raw:
            raise NameCollisionError(
                f"fields {seen[key]!r} and {raw!r} both clean to {clean!r}"
            )
        seen[key] = raw
        mapping[raw] = clean
    return mapping


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every top-level column to its clean name in one projection."""
    mapping = check_collisions(df.columns)
    return df.toDF(*[mapping[c] for c in df.columns])
