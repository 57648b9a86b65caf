"""Landed message lines to an envelope table.

A landed file is a sequence of lines, each one JSON message: ``SCHEMA`` (a stream's JSON
Schema and key properties), ``RECORD`` (one record of a stream) or ``STATE`` (a bookmark).
The envelope keeps every non-blank line, classifies it, and never drops one silently:

* one leading U+FEFF and surrounding white space (CR included) are removed;
* ``error`` is ``malformed`` when the rest is not one JSON object or repeats a key at any
  level, ``unknown_type`` when ``type`` is absent, not a string, or not exactly one of the
  three message types, else NULL.

Parsing is ``try_parse_json`` into VARIANT: JVM-side, one pass, no Python. The work is
map-only, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.evaluation import evaluated
from lakeload.functions.jsonvalues import top_string

MESSAGE_TYPES = ("SCHEMA", "RECORD", "STATE")
DELIVERY = ["feed", "landed_at"]
ORDER = ["landed_at", "feed", "line_no"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stripped_line(line: Column) -> Column:
    """The line without one leading byte-order mark and without surrounding white space."""
    stripped = F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"(?U)^\s+|\s+$", "")
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(stripped)  # most lines have neither


def envelope(lines: DataFrame) -> DataFrame:
    """Classify every line. Adds ``text``, ``msg`` (VARIANT), ``msg_type``, ``stream``,
    ``error`` and ``blank``; keeps the input columns. Blank lines are kept and flagged."""
    df = evaluated(lines, {"text": stripped_line(F.col("line"))})
    # The parser stops after the first value; as the first of exactly two elements, a line can have no text after it.
    df = evaluated(df, {"_pair": F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit(",0]")))})
    alone = F.try_variant_get("_pair", "$[1]", "variant").isNotNull() & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    df = evaluated(df, {"msg": F.when(alone, F.try_variant_get("_pair", "$[0]", "variant"))}).drop("_pair")
    is_obj = F.col("msg").isNotNull() & F.col("text").startswith("{")
    df = evaluated(df, {"blank": F.col("text") == "", "_is_obj": is_obj,
                        "msg_type": F.when(is_obj, top_string(F.col("msg"), "type")),
                        "stream": F.when(is_obj, top_string(F.col("msg"), "stream"))})
    error = (F.when(~F.col("_is_obj"), "malformed")
             .when(F.col("msg_type").isNull() | ~F.col("msg_type").isin(*MESSAGE_TYPES), "unknown_type"))
    return df.withColumn("error", error).drop("_is_obj")


def may_be(message_type: str) -> Column:
    """Whether a raw line can hold this message type: a cheap test that runs before any parsing.

    The type can only be spelled differently with ``\\u`` escapes.
    """
    return F.col("line").contains(message_type) | F.col("line").contains("\\u")


def scan_messages(lines: DataFrame) -> DataFrame:
    """The envelope table: one row per non-blank line, repeats included."""
    env = envelope(lines).where(~F.col("blank"))
    return env.select("feed", "line_no", "landed_at", "msg_type", "stream", "error")


def messages(lines: DataFrame) -> DataFrame:
    """Non-blank, well-formed messages of the three known types, with ``msg`` and ``text``."""
    return envelope(lines).where(~F.col("blank") & F.col("error").isNull())


def records(env: DataFrame) -> DataFrame:
    """RECORD messages with the record object as VARIANT column ``rec``."""
    return (env.where(F.col("msg_type") == "RECORD")
               .withColumn("rec", F.try_variant_get(F.col("msg"), "$.record", "variant")))


def schema_messages(env: DataFrame) -> DataFrame:
    """SCHEMA messages with ``schema_json`` (compact, keys sorted at every level: the schema's
    identity), ``schema_text`` (compact, declaration order kept) and ``key_properties``."""
    sch = F.try_variant_get(F.col("msg"), "$.schema", "variant")
    return (env.where(may_be("SCHEMA") & (F.col("msg_type") == "SCHEMA"))
               .withColumn("schema_json", F.when(F.schema_of_variant(sch).startswith("OBJECT"), F.to_json(sch)))
               .withColumn("schema_text", F.get_json_object(F.col("text"), "$.schema"))
               .withColumn("key_properties",
                           F.try_variant_get(F.col("msg"), "$.key_properties", "array<string>")))


def state_messages(env: DataFrame) -> DataFrame:
    """STATE messages with ``state``: the value object as compact JSON, keys in original order."""
    return (env.where(may_be("STATE") & (F.col("msg_type") == "STATE"))
               .withColumn("state", F.get_json_object(F.col("text"), "$.value")))
