"""Quarantined records mended and loaded, where numbers came as text or listed values were misspelt.

A record is mended by the schema that governs it, checked again as a whole, and loaded only if nothing else is
wrong. All others stay in the quarantine as they are.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.rawjson import array_items, object_members
from lakeload.operators.typing import stream_records, validate_all
from lakeload.plans.common import Feed, ensure_checkpoint_dir
from lakeload.plans.landing import QUARANTINE, load, put, table_name
from lakeload.sinks.tables import new_database, refresh, replace_rows
from lakeload.sources.messages import ORDER

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def mended(raw: str, schema: dict, path: str = "") -> tuple[str, list[str]]:
    """A value's JSON text with its mendable faults mended, and ``'path: new value'`` for each of them."""
    kinds = schema.get("type") or []
    kinds = {kinds} if isinstance(kinds, str) else set(kinds)
    if raw[0] == '"':
        text = json.loads(raw)
        if kinds & {"integer", "number"} and "string" not in kinds:
            number = _NUMBER.fullmatch(text.strip())
            if number and ("number" in kinds or not (number[1] or number[2])):
                return number[0], [f"{path}: {number[0]}"]
        elif text not in (listed := schema.get("enum") or [text]):
            plain = text.strip().lower()
            alike = [v for v in listed if isinstance(v, str) and v.strip().lower() == plain]
            if len(alike) == 1:
                return json.dumps(alike[0]), [f"{path}: {alike[0]}"]
        return raw, []
    if raw[0] == "{" and isinstance(schema.get("properties"), dict):
        known = schema["properties"]
        members = [(k, *(mended(v, known[k], f"{path}.{k}" if path else k) if k in known else (v, []))) for k, v in object_members(raw) or ()]
        return "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v, _ in members) + "}", [r for *_, found in members for r in found]
    if raw[0] == "[" and isinstance(schema.get("items"), dict):
        items = [mended(v, schema["items"], f"{path}[]") for v in array_items(raw)]
        return "[" + ",".join(v for v, _ in items) + "]", [r for _, found in items for r in found]
    return raw, []


def repair(feed: Feed, database: str) -> DataFrame:
    """Mend the invalid records in a database's quarantine, load those that are valid then, and report every one.

    Returns ``feed, line_no, landed_at, stream, outcome, repairs``. ``feed`` must hold the lines behind the quarantine.
    Records without a schema stay. A second run finds only what is left, and loads nothing more.
    """
    spark, quarantine = feed.spark, table_name(database, QUARANTINE)
    ensure_checkpoint_dir(spark)
    refresh(spark, quarantine)
    schemas = {v.schema_id: {"properties": {"record": json.loads(v.schema_json)}} for versions in feed.catalog.versions.values() for v in versions}

    @F.pandas_udf("text string, repairs array<string>")
    def mend(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        rows = [mended(t.strip(), schemas[int(i)]) if pd.notna(i) and int(i) in schemas else (t, []) for t, i in zip(texts, ids, strict=True)]
        return pd.DataFrame({"text": [t for t, _ in rows], "repairs": [sorted(r.removeprefix("record.") for r in found) for _, found in rows]})

    # Ids have 64 bits, which pandas would round in a column with nulls.
    places = spark.table(quarantine).where("reason = 'invalid'").select(*ORDER).distinct()
    invalid = feed.saved_records.join(places, ORDER, "left_semi")
    fixed = invalid.withColumn("_mended", mend("text", F.col("schema_id").cast("string"))).select(
        *ORDER, "stream", "schema_id", F.col("_mended.text").alias("text"), F.col("_mended.repairs").alias("repairs"))
    fixed = fixed.withColumn("rec", F.try_variant_get(F.try_parse_json("text"), "$.record", "variant")).checkpoint(eager=True)
    loaded = F.col("valid") & (F.size("repairs") > 0)
    checked = validate_all(fixed, feed.catalog).select(*ORDER, "stream", "repairs", loaded.alias("loaded")).checkpoint(eager=True)

    good = checked.where("loaded").select(*ORDER).distinct().checkpoint(eager=True)
    for stream in [r[0] for r in checked.where("loaded").select("stream").distinct().collect()]:
        rows = stream_records(fixed.join(good, ORDER, "left_semi"), feed.catalog, stream)
        put(rows.select(*feed.columns(stream)), database, stream)
    replace_rows(spark.table(quarantine).join(good.withColumn("reason", F.lit("invalid")), [*ORDER, "reason"], "left_anti"), quarantine)
    none = F.array().cast("array<string>")
    return checked.select("feed", "line_no", "landed_at", "stream", F.when(F.col("loaded"), "loaded").otherwise("quarantined").alias("outcome"),
                          F.when(F.col("loaded"), F.col("repairs")).otherwise(none).alias("repairs"))


def repair_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stream loaded, and its quarantined records mended where that is possible."""
    database, _ = new_database(spark)
    feed = Feed(spark, folder)
    load(feed, database, {})
    return repair(feed, database)
