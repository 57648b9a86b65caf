"""Rewritten tables hold the same rows, and a copy that differs never takes over."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeload.functions.partitioning import add_partition_columns
from lakeload.plans import loads, table_care
from lakeload.plans.table_care import DifferentRows, compact_accounts, compact_table, data_files, migrate_table, restore, same_rows
from lakeload.sinks.tables import partition_columns

ACCOUNTS = "id long, full_name string, email string, signup_date timestamp, balance decimal(38,18), tier string, updated_at timestamp, _loaded_at timestamp"


def accounts(spark):
    """Made-up accounts with odd values and repeated rows."""
    at = dt.datetime(2026, 9, 1, 23, 59, 59, 123456)
    rows = [(k, [None, "", " a ", "É"][k % 4], "e", at + dt.timedelta(hours=k), Decimal("0.000000000000000001") * k, ["free", "", None, "Pro ", "pro"][k % 5],
             None, [None, at, at + dt.timedelta(days=3)][k % 3]) for k in range(60)]
    return spark.createDataFrame(rows + rows[:7], ACCOUNTS)


def content(rows):
    return sorted(map(str, rows.collect()))


def test_rows_are_compared_with_their_counts(spark):
    one = spark.createDataFrame([(1, {"a": 1, "b": 2}, 0.0), (1, {"a": 1, "b": 2}, 0.0), (2, None, None)], "k int, m map<string,int>, d double")
    assert same_rows(one, one.select("d", "k", "m").orderBy("k"))
    assert not same_rows(one, one.limit(2))
    assert not same_rows(one, one.withColumn("d", -F.col("d")))
    assert not same_rows(one, one.withColumn("k", F.col("k").cast("long")))


def test_a_table_moves_with_all_its_values(spark):
    name = loads.write_table(accounts(spark), "accounts", [])
    before = content(spark.table(name))
    for _ in range(2):
        migrate_table(spark, name, "orc", ["bucket(16, id)"])
        assert content(spark.table(name).drop("id_bucket")) == before
        assert partition_columns(spark, name) == ["id_bucket"] and all(r.file.endswith(".orc") for r in data_files(spark, name).collect())
    migrate_table(spark, name, "parquet", ["months(signup_date)"])
    assert spark.table(name).columns[-1] == "signup_date_month" and content(spark.table(name).drop("signup_date_month")) == before


def test_a_different_copy_never_takes_over(spark, monkeypatch):
    name = loads.write_table(accounts(spark), "accounts", [])
    before = content(spark.table(name))
    with pytest.raises(DifferentRows):  # partitions can't keep empty strings
        migrate_table(spark, name, "orc", ["tier"])
    monkeypatch.setattr(table_care, "add_partition_columns", lambda rows, specs: add_partition_columns(rows.where("id <> 5"), specs))
    with pytest.raises(DifferentRows):
        migrate_table(spark, name, "orc", [])
    assert content(spark.table(name)) == before
    assert len(spark.sql(f"SHOW TABLES IN {name.split('.')[0]}").collect()) == 1


def test_a_switch_that_stopped_is_undone(spark):
    name = loads.write_table(accounts(spark), "accounts", [])
    before = content(spark.table(name))
    spark.sql(f"ALTER TABLE {name} RENAME TO {name[:-1]}__replaced`")
    restore(spark, name)
    assert content(spark.table(name)) == before


def test_small_files_merge_without_changing_rows(spark, tmp_path):
    accounts(spark).write.parquet(str(tmp_path / "account_snapshot.parquet"))
    found = {r.tier: (r.rows, r.files_before, r.files_after) for r in compact_accounts(spark, str(tmp_path)).collect()}
    assert found == {tier: (n, 3, 1) for tier, n in {"free": 14, "": 14, None: 13, "Pro ": 13, "pro": 13}.items()}


@pytest.fixture
def small_tasks(spark):
    """Spark otherwise joins tasks as small as those of a test."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_partitions_keep_several_files(spark, small_tasks):
    rows, parts = add_partition_columns(accounts(spark), ["tier"], exact=True)
    name = loads.write_table(rows, "accounts", parts)
    before = content(spark.table(name))
    size = {r.tier_key: r.bytes for r in data_files(spark, name).collect()}
    for _ in range(2):
        compact_table(spark, name, file_bytes=max(size.values()) // 3)
        assert content(spark.table(name)) == before
        counts = {r.tier_key: r["count"] for r in data_files(spark, name).groupBy("tier_key").count().collect()}
        assert len(counts) == 5 and all(1 <= n <= 8 for n in counts.values()) and max(counts.values()) > 1


def test_partitions_tell_empty_text_from_null(spark):
    rows, parts = add_partition_columns(accounts(spark), ["tier", "truncate(2, full_name)"], exact=True)
    name = loads.write_table(rows, "accounts", parts)
    found = {(r.tier, r.full_name_trunc): r.rows for r in loads._partition_counts(spark, name, parts).collect()}
    wanted = {(r.tier, r.t): r["count"] for r in accounts(spark).groupBy("tier", F.substring("full_name", 1, 2).alias("t")).count().collect()}
    assert found == wanted and ("", "") in found and (None, None) in found
