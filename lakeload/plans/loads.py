"""Batch loads of the landed feed into partitioned tables, and the table maintenance jobs.

The load path is: envelope → route by stream → bind each record to its declared schema →
validate (invalid records go to the quarantine with reasons) → type → stream maps →
flatten → clean names → create the table if absent → conform → append → bookmark.
Each load writes a real table under the session's work folder and returns what it wrote,
read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.exactsums import exact_product
from lakeload.functions.jsonvalues import as_object, rfc3339_timestamp, top_string
from lakeload.functions.names import clean_name_col, clean_names
from lakeload.functions.partitioning import add_partition_columns, days, from_exact_key, hours, months, years
from lakeload.functions.rawjson import text_map_col
from lakeload.operators.flatten import flatten
from lakeload.operators.inference import filled, merged_kinds, record_kinds, type_json, type_of_json
from lakeload.operators.maps import apply_map, parse_maps
from lakeload.plans.common import Feed, ensure_checkpoint_dir
from lakeload.plans.inferred_loads import inferred_frame
from lakeload.plans.landing import BOOKMARKS, QUARANTINE, load, put, table_name
from lakeload.sinks.tables import (
    ConformError, append, conform, ensure_table, new_database, quote, read_back, refresh, replace_rows,
    replace_sources, table_path, widens)
from lakeload.sources.messages import ORDER, read_table, state_messages

log = logging.getLogger(__name__)

LOAD_TIME = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def load_time_literal(when: dt.datetime = LOAD_TIME):
    """A load-time parameter as a timestamp literal, independent of the session time zone."""
    return F.timestamp_micros(F.lit(int(when.timestamp() * 1_000_000)))


def typed_valid(f: Feed, stream: str) -> DataFrame:
    """Valid records of a stream, typed, with clean column names (envelope columns kept)."""
    return f.valid(stream)


def raw_named(f: Feed, stream: str) -> DataFrame:
    """Valid typed records with the stream's raw field names, as stream maps expect them."""
    cols = f.columns(stream)
    node = f.catalog.table_node(stream)
    raw = [p.name for p in node.props]
    return f.valid(stream).select(*[F.col(quote(c)).alias(r) for c, r in zip(cols, raw)])


def write_table(df: DataFrame, table: str, partition_by: list[str] | None = None, database: str | None = None) -> str:
    """Create ``table`` in a fresh database if absent and append ``df``; return its name."""
    spark = df.sparkSession
    if database is None:
        database, _ = new_database(spark)
    name = f"`{database}`.`{table}`"
    ensure_table(df, name, partition_by, table_path(spark, database, table))
    append(df, name)
    return name


ORDER_COLUMNS = ["order_id", "account_id", "placed_at", "status", "total_gross", "currency", "lines", "shipping", "channel"]
# Columns a later schema version adds; a feed that never declares them loads them as NULL.
OPTIONAL_COLUMNS = {"channel": "string"}


def complete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order; optional columns the batch lacks come out NULL."""
    return df.select(*[F.col(quote(c)) if c in df.columns else F.lit(None).cast(OPTIONAL_COLUMNS.get(c, "string")).alias(c)
                       for c in columns])


def load_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship load: valid orders into table ``orders`` partitioned by status.

    Lines that do not load go to table ``quarantine`` with their reasons; once both are
    written, the latest bookmark goes to table ``bookmarks``.
    """
    database, _ = new_database(spark)
    load(Feed(spark, folder), database, {"orders": ["status"]}, ["orders"])
    return complete(spark.table(table_name(database, "orders")), ORDER_COLUMNS)


def load_everything(spark: SparkSession, folder: str) -> str:
    """Load every stream into a new database and return its name."""
    database, _ = new_database(spark)
    load(Feed(spark, folder), database, {})
    return database


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """A validating load of every stream; returns each line that did not load, with a reason."""
    return spark.table(table_name(load_everything(spark, folder), QUARANTINE)).select("feed", "line_no", "landed_at", "stream", "reason")


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The bookmark to resume from after every stream has been loaded: the last STATE message."""
    return spark.table(table_name(load_everything(spark, folder), BOOKMARKS))


def load_rest(f: Feed, commits: DataFrame, configs: DataFrame, database: str) -> None:
    """Write the records that each interrupted setting has still to load, then its new bookmarks.

    ``commits`` holds the bookmarks of earlier loads, and ``configs`` the settings' streams. Table
    ``resumed`` takes the records, and ``load_commits`` one bookmark for each setting and file that
    had any: the file's last STATE. A load that stops before then resumes from the old bookmarks.
    """
    committed = commits.groupBy("config_id", "feed").agg(F.max("last_line_no").alias("committed"))
    streams = (configs.join(commits.select("config_id").distinct(), "config_id")
               .select("config_id", F.explode("streams").alias("stream")).distinct())
    records = f.good.where(F.col("msg_type") == "RECORD").select("feed", "line_no", "landed_at", "stream", "text")
    rest = (records.join(streams, "stream").join(committed, ["config_id", "feed"], "left")
            .where(F.col("committed").isNull() | (F.col("line_no") > F.col("committed")))
            .select("config_id", "feed", "line_no", "landed_at", "stream", "text"))
    put(rest, database, "resumed")
    loaded = f.spark.table(table_name(database, "resumed")).select("config_id", "feed").distinct()
    last = state_messages(f.good).groupBy("feed").agg(F.max(F.struct("line_no", "landed_at", "state")).alias("last"))
    put(loaded.join(last, "feed").select("config_id", "feed", F.col("last.line_no").alias("last_line_no"), "last.state"),
        database, "load_commits")


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Loads restarted from their bookmarks: the lines that each setting still had to load."""
    database, _ = new_database(spark)
    load_rest(Feed(spark, folder), read_table(spark, folder, "load_commits"), read_table(spark, folder, "load_configs"), database)
    return spark.table(table_name(database, "resumed")).select("config_id", "feed", "line_no", "landed_at", "stream")


def record_metadata(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Loaded orders stamped with extraction time, load time and source position."""
    f = Feed(spark, folder)
    v = typed_valid(f, "orders")
    return v.select("order_id",
                    rfc3339_timestamp(top_string(F.col("msg"), "time_extracted")).alias("_extracted_at"),
                    load_time_literal(loaded_at).alias("_loaded_at"),
                    F.col("feed").alias("_feed"), F.col("line_no").alias("_line_no"),
                    F.col("landed_at").alias("_landed_at"))


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders reduced by a stream map to id, status, currency and a renamed gross total."""
    f = Feed(spark, folder)
    spec = {"keep": ["order_id", "status", "currency", "total, gross"], "rename": {"total, gross": "gross"}}
    return apply_map(raw_named(f, "orders"), spec)


def _config(spark: SparkSession, folder: str, config_id: int):
    rows = read_table(spark, folder, "load_configs").where(F.col("config_id") == config_id).collect()
    return rows[0] if rows else None


def map_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Page views kept by setting 9's predicate (longer than one second); NULL drops a row."""
    f = Feed(spark, folder)
    cfg = _config(spark, folder, 9)
    spec = parse_maps(cfg["stream_maps"]).get("page_views") if cfg else {"filter": "duration_ms > 1000"}
    return apply_map(f.valid("page_views"), spec).select("session", "url", "viewed_at", "duration_ms")


def map_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-stream maps of setting 12: open and closed copies of orders, page views dropped.

    Streams that pass unchanged are counted from one validating pass over all records;
    mapped copies are built from their typed source stream.
    """
    from lakeload.operators.typing import validate_all

    f = Feed(spark, folder)
    cfg = _config(spark, folder, 12)
    maps = parse_maps(cfg["stream_maps"]) if cfg else {}
    dropped = {s for s, m in maps.items() if m is None}
    copies = {s: m for s, m in maps.items() if m and m.get("source") and m["source"] != s}
    passing = [s for s in sorted(f.catalog.versions) if s not in dropped and s not in copies]
    changed = [s for s in passing if maps.get(s)]
    elsewhere = [*dropped, *copies, *changed]
    passed = validate_all(f.saved_records, f.catalog).where(F.col("valid"))
    parts = [(passed.where(~F.col("stream").isin(*elsewhere)) if elsewhere else passed).select("stream")]
    for s in changed:
        parts.append(apply_map(f.valid(s), maps[s]).select(F.lit(s).alias("stream")))
    for s, m in copies.items():
        if m["source"] in f.catalog.versions:
            parts.append(apply_map(f.valid(m["source"]), m).select(F.lit(s).alias("stream")))
    allc = parts[0]
    for c in parts[1:]:
        allc = allc.unionByName(c)
    return allc.groupBy("stream").agg(F.count(F.lit(1)).alias("records"))


def flatten_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with every nested object lifted to columns; arrays stay arrays."""
    f = Feed(spark, folder)
    return flatten(complete(typed_valid(f, "orders"), ORDER_COLUMNS), None)


def order_lines_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line item with its position and exact amount, rounded to six decimals."""
    f = Feed(spark, folder)
    v = typed_valid(f, "orders").select("order_id", F.posexplode("lines").alias("line_index", "item"))
    return v.select("order_id", F.col("line_index").cast("int"), F.col("item.sku").alias("sku"),
                    F.col("item.qty").alias("qty"), F.col("item.unit_price").alias("unit_price"),
                    exact_product(F.col("item.qty"), F.col("item.unit_price")).alias("amount"))


def mask_personal_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and payments with names and e-mails hashed (SHA-256) and only the card brand kept."""
    f = Feed(spark, folder)

    def sha(c):
        return F.sha2(c, 256)

    acc = typed_valid(f, "accounts").select(
        F.lit("accounts").alias("stream"), F.col("id").alias("record_id"),
        sha(F.trim(F.col("full_name"))).alias("name_hash"),
        sha(F.lower(F.trim(F.col("e-mail")))).alias("email_hash"),
        F.lit(None).cast("string").alias("card_brand"))
    pay = typed_valid(f, "payments").select(
        F.lit("payments").alias("stream"), F.col("payment_id").alias("record_id"),
        F.lit(None).cast("string").alias("name_hash"), F.lit(None).cast("string").alias("email_hash"),
        F.col("card.brand").alias("card_brand"))
    return acc.unionByName(pay)


def nested_values(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with tags as an array and address as a map of member texts (as written)."""
    f = Feed(spark, folder)
    v = typed_valid(f, "accounts")
    return v.select("id", "tags", text_map_col(F.col("text"), "record", "address").alias("address"))


def partition_time_units(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day and hour partition values of each payment's paid time."""
    f = Feed(spark, folder)
    v = typed_valid(f, "payments")
    p = F.col("paid_at")
    return v.select("payment_id", "paid_at", years(p).alias("paid_at_year"), months(p).alias("paid_at_month"),
                    days(p).alias("paid_at_day"), hours(p).alias("paid_at_hour"))


def _load_partitioned(f: Feed, stream: str, specs: list[str], table: str, df: DataFrame | None = None) -> tuple[str, list[str]]:
    batch = df if df is not None else typed_valid(f, stream).select(*f.columns(stream))
    batch, parts = add_partition_columns(batch, specs, exact=True)
    return write_table(batch, table, parts), parts


def _partition_counts(spark: SparkSession, name: str, parts: list[str]) -> DataFrame:
    counts = spark.table(name).groupBy(*[quote(p) for p in parts]).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(*[from_exact_key(F.col(quote(p))).alias(p.removesuffix("_key")) if p.endswith("_key") else quote(p) for p in parts], "rows")


def _config_specs(spark, folder, config_id, default):
    cfg = _config(spark, folder, config_id)
    return list(cfg["partition_by"] or []) if cfg else default


def partition_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Payments written partitioned by method (setting 7); rows per partition read back."""
    f = Feed(spark, folder)
    name, parts = _load_partitioned(f, "payments", _config_specs(spark, folder, 7, ["method"]), "payments")
    return _partition_counts(spark, name, parts).select("method", "rows")


def partition_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders written partitioned by days(placed at) (setting 3's spec); rows per day partition."""
    f = Feed(spark, folder)
    name, parts = _load_partitioned(f, "orders", _config_specs(spark, folder, 3, ["days(placed at)"]), "orders")
    return _partition_counts(spark, name, parts).select(F.col("placed_at_day").cast("int"), "rows")


def partition_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Orders written partitioned by bucket(16, account_id) (setting 4); rows per bucket."""
    f = Feed(spark, folder)
    name, parts = _load_partitioned(f, "orders", _config_specs(spark, folder, 4, ["bucket(16, account_id)"]), "orders_by_account")
    return _partition_counts(spark, name, parts).select(F.col("account_id_bucket").cast("int"), "rows")


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory written under setting 5 (sku prefix and warehouse); rows per partition."""
    f = Feed(spark, folder)
    specs = _config_specs(spark, folder, 5, ["truncate(4, sku)", "warehouse"])
    name, parts = _load_partitioned(f, "inventory", specs, "inventory")
    return _partition_counts(spark, name, parts).select("sku_trunc", "warehouse", "rows")


def partition_months_bucket_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Page views partitioned as setting 6 (month of view time, bucket of session); rows per partition."""
    f = Feed(spark, folder)
    specs = _config_specs(spark, folder, 6, ["months(viewed_at)", "bucket(8, session)"])
    batch = f.valid("page_views").select(*f.columns("page_views"))
    name, parts = _load_partitioned(f, "page_views", specs, "page_views", batch)
    return _partition_counts(spark, name, parts).select(
        F.col("viewed_at_month").cast("int"), F.col("session_bucket").cast("int"), "rows")


def partition_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per truncation partition: orders and payments by account id, inventory by sku prefix."""
    from lakeload.functions.partitioning import truncate

    f = Feed(spark, folder)
    parts = []
    for stream in ("orders", "payments"):
        v = typed_valid(f, stream)
        val = (truncate(1_000_000, F.col("account_id"), T.LongType()).cast("string")
               if "account_id" in v.columns else F.lit(None).cast("string"))
        parts.append(v.select(F.lit("truncate(1000000, account_id)").alias("spec"), val.alias("value")))
    inv = typed_valid(f, "inventory")
    parts.append(inv.select(F.lit("truncate(4, sku)").alias("spec"), F.substring("sku", 1, 4).alias("value")))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("spec", "value").agg(F.count(F.lit(1)).alias("rows"))


PAYMENT_COLUMNS = ["payment_id", "order_id", "amount", "method", "paid_at", "card"]


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The same payments batch appended twice: every row appears twice, nothing deduplicated."""
    f = Feed(spark, folder)
    batch = typed_valid(f, "payments").select(*PAYMENT_COLUMNS)
    database, _ = new_database(spark)
    name = f"`{database}`.`payments`"
    ensure_table(batch, name, [], table_path(spark, database, "payments"))
    append(batch, name)
    append(batch, name)
    return read_back(spark, name, PAYMENT_COLUMNS)


ACCOUNT_COLUMNS = ["id", "full_name", "email", "signup_date", "balance", "tier", "updated_at", "_loaded_at"]


def _snapshot_table(spark: SparkSession, folder: str) -> str:
    snap = read_table(spark, folder, "account_snapshot").select(*ACCOUNT_COLUMNS)
    return write_table(snap, "accounts", [])


def incoming_accounts(f: Feed) -> DataFrame:
    """Valid accounts records in the columns of the accounts table, with their place in the feed."""
    v = typed_valid(f, "accounts")
    return v.select("id", "full_name", F.col("e-mail").alias("email"), F.col("Signup_Date").alias("signup_date"),
                    "balance", "tier", "updated_at", *ORDER)


def append_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Feed accounts appended to the accounts table by column name; an incompatible batch is rejected."""
    f = Feed(spark, folder)
    name = _snapshot_table(spark, folder)
    batch_a = incoming_accounts(f).drop(*ORDER)
    append(batch_a, name)
    batch_b = typed_valid(f, "accounts").select(*f.columns("accounts")).withColumnsRenamed(
        {"e-mail": "email", "Signup_Date": "signup_date"})
    try:
        append(batch_b, name)
    except ConformError as e:
        log.warning("batch rejected: %s", e)
    return read_back(spark, name, ACCOUNT_COLUMNS)


def refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accounts table after another session appended to it, refreshing first."""
    snap = read_table(spark, folder, "account_snapshot").select(*ACCOUNT_COLUMNS)
    database, _ = new_database(spark)
    name = f"`{database}`.`accounts`"
    ensure_table(snap, name, [], table_path(spark, database, "accounts"))
    spark.table(name).count()
    other = spark.newSession()
    snap_other = read_table(other, folder, "account_snapshot").select(*ACCOUNT_COLUMNS)
    snap_other.write.insertInto(name, overwrite=False)
    refresh(spark, name)
    return read_back(spark, name, ACCOUNT_COLUMNS)


def latest_version(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), via a partial aggregation."""
    cols = [c for c in df.columns if c != key]
    w = F.max(F.struct(*order, *[F.col(quote(c)).alias(c) for c in cols])).alias("_w")
    return df.groupBy(key).agg(w).select(key, *[F.col("_w")[c].alias(c) for c in cols])


def keep_latest_accounts(spark: SparkSession, table: str) -> None:
    """Overwrite an accounts table that repeated appends left with several versions of an id by the latest ones."""
    latest = latest_version(spark.table(table), "id", [F.col("updated_at").alias("_o1"), F.col("_loaded_at").alias("_o2")])
    replace_rows(latest, table)


def snapshot_dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only accounts table repaired to one row per id, the latest version."""
    name = _snapshot_table(spark, folder)
    keep_latest_accounts(spark, name)
    return read_back(spark, name, ACCOUNT_COLUMNS)


def upsert_accounts(existing: DataFrame, incoming: DataFrame, loaded_at) -> DataFrame:
    """Merge incoming account versions into existing rows: one row per id, the latest version.

    Greatest ``updated_at`` wins (NULL lowest); on a tie incoming beats existing, a later
    message beats an earlier one, and among existing rows the latest ``_loaded_at`` wins.
    """
    ex = existing.select(*ACCOUNT_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_la"),
                         F.lit(None).cast("string").alias("_fd"), F.lit(None).cast("long").alias("_ln"))
    inc = incoming.select(*ACCOUNT_COLUMNS[:-1], loaded_at.alias("_loaded_at"), F.lit(1).alias("_src"),
                          F.col("landed_at").alias("_la"), F.col("feed").alias("_fd"), F.col("line_no").alias("_ln"))
    both = ex.unionByName(inc)
    order = [F.col("updated_at").alias("_o1"), F.col("_src").alias("_o2"), F.col("_la").alias("_o3"),
             F.col("_fd").alias("_o4"), F.col("_ln").alias("_o5"), F.col("_loaded_at").alias("_o6")]
    return latest_version(both, "id", order).select(*ACCOUNT_COLUMNS)


def upsert_accounts_by_key(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Valid feed accounts merged into the accounts table by id, one row per id."""
    f = Feed(spark, folder)
    name = _snapshot_table(spark, folder)
    merged = upsert_accounts(spark.table(name), incoming_accounts(f), load_time_literal(loaded_at))
    replace_rows(merged, name)
    return read_back(spark, name, ACCOUNT_COLUMNS)


def load_deliveries(f: Feed, database: str) -> str:
    """Load orders delivery by delivery; each replaces its file's earlier rows. Returns the table's name.

    First deliveries of all files are loaded together, then all second ones, and so on.
    """
    name = table_name(database, "orders")
    nth = F.row_number().over(Window.partitionBy("feed").orderBy("landed_at")).alias("nth")
    deliveries = f.lines.select("feed", "landed_at").distinct().select("feed", "landed_at", nth).checkpoint(eager=True)
    orders = f.valid("orders")
    for n in range(1, (deliveries.agg(F.max("nth")).first()[0] or 0) + 1):
        now = deliveries.where(F.col("nth") == n)
        batch = complete(orders.join(now, ["feed", "landed_at"], "left_semi"), ORDER_COLUMNS + ["feed"])
        replace_sources(batch, now, "feed", name, table_path(f.spark, database, "orders"))
    return name


def reload_feed_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Orders loaded so that a file landed again replaces its earlier rows instead of adding to them."""
    database, _ = new_database(spark)
    ensure_checkpoint_dir(spark)
    return read_back(spark, load_deliveries(Feed(spark, folder), database), ORDER_COLUMNS + ["feed"])


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the accounts table from setting 2's first batch if absent, then try again from payments."""
    f = Feed(spark, folder)
    cfg = _config(spark, folder, 2)
    maps = parse_maps(cfg["stream_maps"]) if cfg else {}
    depth = cfg["flatten_max_depth"] if cfg else 1
    specs = list(cfg["partition_by"] or []) if cfg else ["tier"]
    table = cfg["table_name"] if cfg else "accounts"
    first = clean_names(flatten(apply_map(raw_named(f, "accounts"), maps.get("accounts")), depth))
    first, parts = add_partition_columns(first, specs)
    database, _ = new_database(spark)
    name = f"`{database}`.`{table}`"
    ensure_table(first, name, parts, table_path(spark, database, table))
    second = clean_names(raw_named(f, "payments"))
    ensure_table(second, name, [], table_path(spark, database, table))
    cols = spark.catalog.listColumns(name)
    order = list(first.columns)
    rows = [(c.name, c.dataType, bool(c.isPartition), order.index(c.name) + 1 if c.name in order else None) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, ordinal int")


def load_with_stream_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Orders under setting 3: filter, rename, flatten two levels, clean names, partition by day placed."""
    name, columns = _orders_by_day(spark, folder)
    return read_back(spark, name, columns)


def _orders_by_day(spark: SparkSession, folder: str) -> tuple[str, list[str]]:
    f = Feed(spark, folder)
    cfg = _config(spark, folder, 3)
    maps = parse_maps(cfg["stream_maps"]) if cfg else {"orders": {"filter": "status <> 'cancelled'",
                                                                  "rename": {"total, gross": "total_gross"}}}
    depth = cfg["flatten_max_depth"] if cfg else 2
    specs = list(cfg["partition_by"] or []) if cfg else ["days(placed at)"]
    batch = clean_names(flatten(apply_map(raw_named(f, "orders"), maps.get("orders")), depth))
    if "channel" not in batch.columns:
        batch = batch.withColumn("channel", F.lit(None).cast("string"))
    columns = batch.columns
    batch, parts = add_partition_columns(batch, specs)
    return write_table(batch, cfg["table_name"] if cfg else "orders", parts), columns


def partition_pruned_read(spark: SparkSession, folder: str) -> DataFrame:
    """One week of the day-partitioned orders table, read with a filter that prunes partitions."""
    name, _ = _orders_by_day(spark, folder)
    lo = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc)
    return read_orders_between(spark, name, lo, hi)


def read_orders_between(spark: SparkSession, table: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with lo <= placed_at < hi; the day-partition predicate lets Spark skip other days."""
    lo_day, hi_day = int(lo.timestamp() // 86400), int((hi.timestamp() - 1e-6) // 86400)
    t = spark.table(table)
    lo_ts = F.timestamp_micros(F.lit(int(lo.timestamp() * 1_000_000)))
    hi_ts = F.timestamp_micros(F.lit(int(hi.timestamp() * 1_000_000)))
    return (t.where(F.col("placed_at_day").between(lo_day, hi_day))
             .where((F.col("placed_at") >= lo_ts) & (F.col("placed_at") < hi_ts))
             .select("order_id", "placed_at", "status", "total_gross"))


def sequential_batch_conform(spark: SparkSession, folder: str, stream: str = "payments") -> DataFrame:
    """Load a stream delivery by delivery: the first delivery's inferred schema creates the
    table; each later delivery is accepted when its columns exist and widen losslessly.

    Per-delivery inference is one grouped aggregation over (delivery, field). The table never
    changes after creation, so every later decision depends only on the first schema and all
    deliveries are judged in parallel; only distinct pairs of type strings reach the driver.
    """
    f = Feed(spark, folder)
    recs = record_kinds(f.good.where(F.col("stream") == stream)).select("feed", "landed_at", F.explode(as_object(F.col("kinds"))).alias("field", "value"))
    types = (recs.groupBy("feed", "landed_at", clean_name_col(F.col("field")).alias("column"))
             .agg(merged_kinds(F.col("value")).alias("kinds")).select("feed", "landed_at", "column", type_json("kinds").alias("dtype")))
    batches = f.good.where((F.col("msg_type") == "RECORD") & (F.col("stream") == stream)).select("feed", "landed_at").distinct()
    first = batches.agg(F.min(F.struct("landed_at", "feed")).alias("b")).collect()[0]["b"]
    if first is None:
        return spark.createDataFrame([], "feed string, landed_at timestamp, outcome string, reason string")
    table = types.where((F.col("feed") == first["feed"]) & (F.col("landed_at") == F.lit(first["landed_at"])))
    table = table.select("column", F.col("dtype").alias("table_dtype"))
    pairs = (types.join(F.broadcast(table), "column").select("dtype", "table_dtype").distinct().collect())
    compat = [(p["dtype"], p["table_dtype"], widens(filled(type_of_json(p["dtype"])), filled(type_of_json(p["table_dtype"])))) for p in pairs]
    compat_df = spark.createDataFrame(compat, "dtype string, table_dtype string, ok boolean")
    judged = (types.join(F.broadcast(table), "column", "left")
                   .join(F.broadcast(compat_df), ["dtype", "table_dtype"], "left")
                   .withColumn("offence", F.when(F.col("table_dtype").isNull(), F.concat(F.lit("extra: "), "column"))
                               .when(~F.coalesce("ok", F.lit(False)), F.concat(F.lit("type: "), "column"))))
    first_offence = (judged.where(F.col("offence").isNotNull())
                     .groupBy("feed", "landed_at").agg(F.min(F.struct("column", "offence"))["offence"].alias("reason")))
    is_first = (F.col("feed") == first["feed"]) & (F.col("landed_at") == F.lit(first["landed_at"]))
    return (batches.join(first_offence, ["feed", "landed_at"], "left")
                   .select("feed", "landed_at",
                           F.when(is_first, "created").when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
                           F.when(is_first, F.lit(None).cast("string")).otherwise(F.col("reason")).alias("reason")))


def run_all_load_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Run every load setting against the landed feed and CSV exports; report each outcome.

    A setting loads its streams (``shipments`` is the CSV entity), applies its stream maps,
    flattens and cleans names, lands all streams in one table (union by name), checks its
    partition spec before writing, creates the table and appends. A setting fails, and writes
    nothing, if its partition spec names a column that its rows lack. Streams without a declared
    schema have columns inferred from their records. Typed streams are shared across settings, so
    each stream is typed once.
    """
    from lakeload.functions.partitioning import parse_spec, resolve_source
    from lakeload.operators.maps import fan_in, map_streams as apply_stream_maps
    from lakeload.plans.csv_loads import SHIPMENT_COLUMNS, _data, well_formed

    f = Feed(spark, folder)
    configs = read_table(spark, folder, "load_configs").orderBy("config_id").collect()
    database, _ = new_database(spark)
    shipments = None
    results = []
    inferred = {}

    def typed_stream(name: str) -> DataFrame | None:
        if name in f.catalog.versions:
            return raw_named(f, name)
        if name not in inferred:
            inferred[name] = inferred_frame(f.good.where(F.col("stream") == name), name)
        return inferred[name]

    for cfg in configs:
        maps = parse_maps(cfg["stream_maps"])
        if "shipments" in (cfg["streams"] or []) and shipments is None:
            shipments = well_formed(_data(spark, folder)).select(*SHIPMENT_COLUMNS)
        needed = dict.fromkeys([*(cfg["streams"] or []), *(m["source"] for m in maps.values() if m and m.get("source"))])
        streams = {s: shipments if s == "shipments" else typed_stream(s) for s in needed}
        streams = {s: rows for s, rows in streams.items() if rows is not None}
        mapped = apply_stream_maps(streams, maps)
        mapped = {k: v for k, v in mapped.items() if k in (cfg["streams"] or []) or (maps.get(k) or {}).get("source")}
        depth = cfg["flatten_max_depth"]
        frames = [clean_names(flatten(df, depth) if depth is not None else df) for df in mapped.values()]
        if not frames:
            results.append((cfg["config_id"], cfg["table_name"], "written", 0))
            continue
        batch = fan_in(frames)
        specs = list(cfg["partition_by"] or [])
        if any(resolve_source(parse_spec(s), batch.columns) is None for s in specs):
            results.append((cfg["config_id"], cfg["table_name"], "failed", None))
            continue
        batch, parts = add_partition_columns(batch, specs)
        batch = batch.checkpoint(eager=True)
        write_table(batch, cfg["table_name"], parts, database)
        results.append((cfg["config_id"], cfg["table_name"], "written", batch.count()))
    return spark.createDataFrame(results, "config_id long, table_name string, outcome string, rows_written long")
