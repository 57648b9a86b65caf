"""Reports over the landed feed: envelopes, files, schemas, fields, bookmarks, lags.

All of them are aggregations with partial (map-side) aggregation, so a hot file, stream
or key collapses before the shuffle. Ordering questions ("first", "last") use
``min``/``max`` over structs instead of windows, and segment questions use the binned
range lookup, so no single group is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.jsonvalues import as_object, json_by_value, json_kind, member
from lakeload.functions.names import clean_name_col
from lakeload.functions.rawjson import raw_member_col
from lakeload.operators.inference import merged_kinds, record_kinds, simple_type, type_json, type_name, widest
from lakeload.operators.ranges import DEFAULT_BIN_WIDTH, latest_marker, prefix_sum
from lakeload.operators.typing import validate_all
from lakeload.plans.common import Feed, key_json, keys_present
from lakeload.sources.messages import DELIVERY, ORDER, read_table, scan_messages as _scan
from lakeload.sources.messages import schema_messages, state_messages

_ERRORS = ("malformed", "unknown_type")


def scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank landed line with its message type and stream, or why it is not a message."""
    return _scan(read_table(spark, folder, "feed_lines"))


def route_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: RECORD messages, distinct files and distinct deliveries carrying them."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD")
    files = (recs.groupBy("stream", "feed", "landed_at").agg(F.count("*").alias("n"))
                 .groupBy("stream", "feed").agg(F.sum("n").alias("n"), F.count("*").alias("deliveries")))
    return files.groupBy("stream").agg(F.sum("n").alias("records"), F.count("*").alias("feeds"), F.sum("deliveries").alias("deliveries"))


def feed_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and error kind: lines that could not be read as messages, and the first one."""
    f = Feed(spark, folder)
    return (f.messages.where(F.col("error").isin(*_ERRORS))
             .groupBy("feed", "error")
             .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))


def feed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: line and message counts, errors, and whether the last line is a STATE."""
    f = Feed(spark, folder)
    e = f.env
    is_state = (F.col("msg_type") == "STATE") & F.col("error").isNull() & ~F.col("blank")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    ok = ~F.col("blank") & F.col("error").isNull()
    return (e.groupBy("feed", "landed_at")
             .agg(F.count(F.lit(1)).alias("lines"),
                  n(F.col("blank")).alias("blank"),
                  n(ok & (F.col("msg_type") == "RECORD")).alias("records"),
                  n(ok & (F.col("msg_type") == "SCHEMA")).alias("schemas"),
                  n(ok & (F.col("msg_type") == "STATE")).alias("states"),
                  n(~F.col("blank") & F.col("error").isNotNull()).alias("errors"),
                  F.max(F.struct(F.col("line_no"), is_state.alias("s")))["s"].alias("ends_with_state")))


def dedupe_replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed (file, line) once, with its first landing time and how often it arrived."""
    lines = read_table(spark, folder, "feed_lines")
    return (lines.groupBy("feed", "line_no")
                 .agg(F.min("line").alias("line"), F.min("landed_at").alias("first_landed_at"),
                      F.count(F.lit(1)).alias("copies")))


def late_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that landed more than a day after the end of the day named in their path."""
    lines = read_table(spark, folder, "feed_lines")
    d = (lines.select("feed", "landed_at").distinct()
              .withColumn("path_date", F.regexp_extract("feed", r"/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date"))
              .where(F.col("path_date").isNotNull()))
    day_micros = 86_400_000_000
    start = F.unix_date("path_date").cast("long") * day_micros
    return (d.where(F.unix_micros("landed_at") > start + 2 * day_micros)
             .select("feed", "landed_at", "path_date",
                     ((F.unix_micros("landed_at") - (start + day_micros)) / 3_600_000_000).alias("lag_hours")))


def state_bookmarks_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's final bookmark: the STATE with the largest line number."""
    f = Feed(spark, folder)
    st = state_messages(f.good)
    last = F.max(F.struct("line_no", "state")).alias("last")
    return st.groupBy("feed", "landed_at").agg(last).select("feed", "landed_at", "last.line_no", "last.state")


def records_between_states(spark: SparkSession, folder: str) -> DataFrame:
    """Records between consecutive bookmarks of each delivery: the commit batches of a resumable load."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD").select(*DELIVERY, "line_no")
    states = f.good.where(F.col("msg_type") == "STATE").select(*DELIVERY, "line_no")
    seg = latest_marker(recs, states, DELIVERY, "line_no", [], prefix="st")
    return (seg.groupBy("feed", "landed_at", F.col("st_ord").cast("int").alias("segment"))
               .agg(F.count(F.lit(1)).alias("records"), F.min("st_next").alias("end_line_no")))


def uncommitted_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed file and setting: the commit position and the RECORD lines still to load."""
    commits = (read_table(spark, folder, "load_commits").groupBy("config_id", "feed")
               .agg(F.max("last_line_no").alias("committed_line_no"), F.max("committed_at").alias("last_committed_at")))
    return records_after(commits, Feed(spark, folder).good.where(F.col("msg_type") == "RECORD"))


def records_after(commits: DataFrame, records: DataFrame, bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """``commits`` with ``remaining_records``: how many records of its file follow ``committed_line_no``.

    Only the lines around a commit are compared one by one. Later ones are counted by bins of
    line numbers, so a large file brings a row for each bin to its commits.
    """
    def bin_of(line: str) -> Column:
        return F.floor(F.col(line) / bin_width)

    placed = commits.withColumn("bin", bin_of("committed_line_no"))
    lines = records.groupBy("feed", bin_of("line_no").alias("bin"), "line_no").agg(F.count("*").alias("n"))
    near = placed.join(lines, ["feed", "bin"]).where("line_no > committed_line_no")
    bins = records.groupBy("feed", bin_of("line_no").alias("later")).agg(F.count("*").alias("n"))
    far = placed.join(bins, "feed").where("later > bin")
    found = [c.select("config_id", "feed", "committed_line_no", "last_committed_at", "n")
             for c in (near, far, placed.withColumn("n", F.lit(0).cast("long")))]
    return (found[0].union(found[1]).union(found[2]).groupBy("config_id", "feed", "committed_line_no", "last_committed_at")
            .agg(F.sum("n").alias("remaining_records")))


def schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct declared schema of each stream: first appearance and how often declared."""
    f = Feed(spark, folder)
    sm = schema_messages(f.good).where(F.col("schema_json").isNotNull())
    props = F.array_sort(F.map_keys(F.try_variant_get(F.parse_json("schema_json"), "$.properties", "map<string,variant>")))
    first = F.min(F.struct(*ORDER)).alias("first")
    return (sm.groupBy("stream", "schema_json")
              .agg(first, F.count(F.lit(1)).alias("messages"))
              .select("stream", "schema_json", F.coalesce(props, F.array().cast("array<string>")).alias("properties"),
                      F.col("first.feed").alias("first_feed"), F.col("first.line_no").alias("first_line_no"),
                      F.col("first.landed_at").alias("first_landed_at"), "messages"))


def stream_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: latest key properties, distinct schemas, records with and without a schema."""
    f = Feed(spark, folder)
    sm = schema_messages(f.good)
    sch = (sm.groupBy("stream")
             .agg(F.max_by(F.coalesce("key_properties", F.array().cast("array<string>")), F.struct(*ORDER)).alias("key_properties"),
                  F.countDistinct("schema_json").alias("schema_versions")))
    recs = (f.records.groupBy("stream")
            .agg(F.sum(F.when(F.col("schema_id").isNotNull(), 1).otherwise(0)).cast("long").alias("declared_records"),
                 F.sum(F.when(F.col("schema_id").isNull(), 1).otherwise(0)).cast("long").alias("undeclared_records")))
    out = sch.join(recs, "stream", "full")
    return (out.where(F.col("stream").isNotNull())
               .select("stream", "key_properties",
                       F.coalesce("schema_versions", F.lit(0)).cast("long").alias("schema_versions"),
                       F.coalesce("declared_records", F.lit(0)).cast("long").alias("declared_records"),
                       F.coalesce("undeclared_records", F.lit(0)).cast("long").alias("undeclared_records")))


def _record_fields(recs: DataFrame) -> DataFrame:
    """One row per top-level field of each record: ``field`` and ``value`` (VARIANT)."""
    return recs.select("*", F.explode(as_object(F.col("rec"))).alias("field", "value"))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Record fields that the governing declared schema does not know, per stream."""
    f = Feed(spark, folder)
    cat = f.catalog
    known = [(s, v.schema_id, [p.name for p in v.node.props or ()]) for s, vs in cat.versions.items() for v in vs]
    props = spark.createDataFrame(known, "stream string, schema_id long, props array<string>")
    recs = f.records.where(F.col("schema_id").isNotNull()).join(F.broadcast(props), ["stream", "schema_id"])
    fields = _record_fields(recs).where(~F.array_contains("props", F.col("field")))
    first = F.min(F.struct(*ORDER)).alias("first")
    return (fields.groupBy("stream", "field").agg(F.count(F.lit(1)).alias("records"), first)
                  .select("stream", "field", "records", F.col("first.feed").alias("first_feed"),
                          F.col("first.line_no").alias("first_line_no")))


def field_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields whose values arrive with more than one JSON kind within a stream."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD").withColumn("rec", F.try_variant_get("msg", "$.record", "variant"))
    fields = _record_fields(recs).withColumn("kind", json_kind(F.col("value"))).where(F.col("kind") != "null")
    return (fields.groupBy("stream", "field")
                  .agg(F.array_sort(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("records"))
                  .where(F.size("kinds") >= 2))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and field: share of records in which the field is present and not null."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD").withColumn("rec", F.try_variant_get("msg", "$.record", "variant"))
    totals = recs.groupBy("stream").agg(F.count(F.lit(1)).alias("records"))
    fields = (_record_fields(recs)
              .groupBy("stream", "field")
              .agg(F.sum(F.when(F.is_variant_null("value"), 0).otherwise(1)).cast("long").alias("filled")))
    return (fields.join(totals, "stream")
                  .select("stream", "field", "records", "filled",
                          (F.col("filled") / F.col("records")).cast("double").alias("fill_rate")))


def clean_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and raw field name: its clean column name and whether it collides."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD").withColumn("rec", F.try_variant_get("msg", "$.record", "variant"))
    names = (recs.select("stream", F.explode(F.map_keys(as_object(F.col("rec")))).alias("raw_name"))
                 .distinct()
                 .withColumn("clean_name", clean_name_col(F.col("raw_name")))
                 .withColumn("_lc", F.lower("clean_name")))
    groups = (names.groupBy(F.col("stream").alias("_s"), F.col("_lc").alias("_glc"))
                   .agg(F.countDistinct("raw_name").alias("_n")))
    return (names.join(groups, names["stream"].eqNullSafe(groups["_s"]) & (names["_lc"] == groups["_glc"]))
                 .select("stream", "raw_name", "clean_name", (F.col("_n") > 1).alias("collides")))


def infer_records(spark: SparkSession, folder: str) -> DataFrame:
    """A column type for every top-level field of every stream, inferred from the values alone."""
    fields = record_kinds(Feed(spark, folder).good).select("stream", F.explode(as_object(F.col("kinds"))).alias("field", "value"))
    return fields.groupBy("stream", "field").agg(merged_kinds(F.col("value")).alias("kinds")).select("stream", "field", type_name("kinds").alias("spark_type"))


def schema_widening_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """One type for every field of every stream that takes what each delivery alone would infer."""
    return widened_types(Feed(spark, folder).good)


def widened_types(messages: DataFrame) -> DataFrame:
    """``stream, field, spark_type``: the types inferred for each delivery, merged until they take every delivery.

    A delivery's types are those of a table made from it alone. Merging them in any order gives the same result.
    """
    fields = record_kinds(messages).select(*DELIVERY, "stream", F.explode(as_object(F.col("kinds"))).alias("field", "value"))
    each = fields.groupBy(*DELIVERY, "stream", "field").agg(merged_kinds(F.col("value")).alias("kinds"))
    kinds = each.select("stream", "field", "kinds").distinct().withColumn("type", type_json("kinds"))
    return widest(kinds, ["stream", "field"]).select("stream", "field", simple_type("type").alias("spark_type"))


def records_missing_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose governing schema names key properties that are absent or null."""
    f = Feed(spark, folder)
    recs = f.records.where(F.size("schema_keys") > 0)
    obj = as_object(F.col("rec"))
    missing = F.array_sort(F.filter("schema_keys", lambda k: F.try_element_at(obj, k).isNull()
                                    | F.is_variant_null(F.try_element_at(obj, k))))
    return (recs.withColumn("missing", missing).where(F.size("missing") > 0)
                .select("feed", "line_no", "landed_at", "stream", "missing"))


def keyed_valid_records(f: Feed) -> DataFrame:
    """Valid records of every keyed stream with ``key_json``; records missing a key are dropped."""
    parts, _ = [], f.saved_records
    for s in f.keyed_streams():
        keys = f.key_properties(s)
        v = f.valid(s).where(keys_present(F.col("rec"), keys))
        parts.append(v.select("stream", "feed", "line_no", "landed_at", "rec", "text",
                              key_json(F.col("rec"), keys).alias("key_json")))
    if not parts:
        return f.records.select("stream", "feed", "line_no", "landed_at", "rec", "text", F.lit("[]").alias("key_json")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def latest_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid record per key of each keyed stream: the upsert view of the feed."""
    f = Feed(spark, folder)
    k = keyed_valid_records(f)
    last = (k.groupBy("stream", "key_json").agg(F.max(F.struct(*ORDER, "text")).alias("w"))
             .select("stream", "key_json", "w.feed", "w.line_no", "w.landed_at", "w.text"))
    return last.select("stream", "key_json", "feed", "line_no", "landed_at",
                       raw_member_col(F.col("text"), "record").alias("record_json"))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that arrive more than once in a stream, with how many distinct versions they carry."""
    f = Feed(spark, folder)
    k = keyed_valid_records(f)
    return (k.groupBy("stream", "key_json")
             .agg(F.count(F.lit(1)).alias("records"), F.countDistinct(json_by_value(F.col("rec"))).alias("versions"))
             .where(F.col("records") >= 2))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyed stream: exact record count and an estimate of distinct keys (HyperLogLog++)."""
    f = Feed(spark, folder)
    k = keyed_valid_records(f)
    return k.groupBy("stream").agg(F.count(F.lit(1)).alias("records"),
                                   F.approx_count_distinct("key_json", 0.01).cast("double").alias("approx_keys"))


def approx_record_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: record size percentiles (code points) and the exact maximum."""
    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD")
    size = F.char_length(F.regexp_replace("line", r"^\s+|\s+$", ""))
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], 10_000)
    return (recs.groupBy("stream").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(size).alias("max_size"))
                .select("stream", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                        F.col("q")[2].cast("long").alias("p99"), F.col("max_size").cast("long").alias("max_size")))


def extraction_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: median and 95th percentile delay from extraction to landing (nearest rank).

    Equal delays are counted first; running counts over ranges of delays then place each rank
    exactly, at any number of records and without gathering a stream in one task.
    """
    from lakeload.functions.jsonvalues import rfc3339_timestamp, top_string

    f = Feed(spark, folder)
    recs = f.good.where(F.col("msg_type") == "RECORD")
    te = rfc3339_timestamp(top_string(F.col("msg"), "time_extracted"))
    lags = (recs.select(F.struct("stream").alias("group"), (F.unix_micros("landed_at") - F.unix_micros(te)).alias("lag"))
                .where(F.col("lag").isNotNull()).groupBy("group", "lag").agg(F.count("*").alias("same")))
    total = lags.groupBy("group").agg(F.sum("same").alias("n"))
    placed = prefix_sum(lags, ["group"], "lag", "same", "before", bin_width=60_000_000).join(total, "group")

    def at(percent: int) -> Column:
        """The delay, in seconds, whose equals hold the rank ``ceil(percent * n / 100)``."""
        rank = F.floor((F.col("n") * percent + 99) / 100)
        return F.max(F.when((F.col("before") < rank) & (rank <= F.col("before") + F.col("same")), F.col("lag"))) / 1_000_000

    return (placed.groupBy("group", "n").agg(at(50).alias("p50_seconds"), at(95).alias("p95_seconds"))
                  .select("group.stream", "n", "p50_seconds", "p95_seconds"))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that break their declared schema, each with all of its faults."""
    f = Feed(spark, folder)
    faulty = f.stream("orders").where(F.col("schema_id").isNotNull() & ~F.col("valid"))
    return faulty.select("feed", "line_no", "landed_at", F.to_json(F.try_variant_get("rec", "$.order_id", "variant")).alias("order_id"), "reasons")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: records read, loaded and quarantined, so that nothing is lost silently."""
    f = Feed(spark, folder)
    v = validate_all(f.saved_records, f.catalog)
    return (v.groupBy("stream")
             .agg(F.count(F.lit(1)).alias("read"),
                  F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("loaded"),
                  F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("quarantined")))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding an outsized share (about 1% or more) of valid orders.

    Per-account counts come from a grouped count that combines map-side, so a hot account
    collapses before the shuffle; counts are exact, so the share threshold is exact too.
    """
    f = Feed(spark, folder)
    orders = f.valid("orders").select("account_id")
    n = orders.count()
    counts = orders.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= 0.0095 * n).select("account_id", F.col("c").cast("double").alias("approx_orders"))
