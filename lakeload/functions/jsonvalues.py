"""Helpers over VARIANT values parsed from JSON text.

Kinds follow JSON's own value kinds, with numbers split by how they are written:
``integer`` (no fraction, no exponent), ``fraction`` and ``exponent``. VARIANT keeps
integers as integer types, plain fractions as decimals and exponent numbers as doubles,
so the kind is read from ``schema_of_variant`` without leaving the JVM. A zero fraction
(``12.00``) is ``DECIMAL(2,0)`` there, an integer ``BIGINT`` up to 64 bits and ``DECIMAL(19,0)``
or wider beyond; of numbers that large, one written with a zero fraction reads as ``integer``.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("string", "boolean", "integer", "fraction", "exponent", "array", "object")

# RFC 3339 date-time: full date, 'T', full time with optional fraction, and an offset.
RFC3339_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# RFC 3339 full-date.
RFC3339_DATE = r"^\d{4}-\d{2}-\d{2}$"


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: one of KINDS, 'null' for JSON null, SQL NULL when absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when((s == "BIGINT") | (s.rlike(r"^DECIMAL\(\d+,0\)$") & F.try_variant_get(v, "$", "bigint").isNull()), "integer")
        .when(s.startswith("DECIMAL"), "fraction")
        .when(s.isin("DOUBLE", "FLOAT"), "exponent")
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("string")
    )


def as_object(v: Column) -> Column:
    """VARIANT object as map<string, variant>; NULL for anything that is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """VARIANT array as array<variant>; NULL for anything that is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def member(obj_map: Column, key: str) -> Column:
    """Member of an object map by exact key; NULL when absent."""
    return F.try_element_at(obj_map, F.lit(key))


def string_value(v: Column) -> Column:
    """The string of a JSON string value, NULL for every other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def top_string(v: Column, key: str) -> Column:
    """Top-level string member of a JSON object (NULL when absent or not a string)."""
    return string_value(F.try_variant_get(v, f"$.{key}", "variant"))


def variant_text(v: Column) -> Column:
    """A value as text: strings as they are, JSON null as NULL, anything else as JSON."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def rfc3339_timestamp(s: Column) -> Column:
    """Parse an RFC 3339 date-time string to a timestamp; NULL unless valid."""
    return F.when(s.rlike(RFC3339_DATETIME), s.try_cast("timestamp"))


def rfc3339_date(s: Column) -> Column:
    """Parse an RFC 3339 full-date string to a date; NULL unless valid."""
    return F.when(s.rlike(RFC3339_DATE), s.try_cast("date"))


_POWERS = re.compile(r'"(?:[^"\\]|\\.)*"|-?[0-9.]+E-?[0-9]+')


@F.pandas_udf(T.StringType())
def _without_powers(texts: pd.Series) -> pd.Series:
    """JSON texts with numbers such as 1.5E7 written out."""
    plain = lambda m: m[0] if m[0][0] == '"' else format(Decimal(m[0]), "f")
    return texts.map(lambda t: _POWERS.sub(plain, t), na_action="ignore")


def json_by_value(v: Column) -> Column:
    """A VARIANT value as JSON text that is the same for equal values, however their numbers were written."""
    text = F.to_json(v)
    text = F.coalesce(_without_powers(F.when(text.rlike("[0-9]E-?[0-9]"), text)), text)
    return F.regexp_replace(text, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=[0-9])\.0(?![0-9])', "$1")
