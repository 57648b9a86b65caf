"""Every load setting is run and reported."""

import json

from conftest import feed_frame

from lakeload.plans.loads import run_all_load_configs


def test_settings_report_the_rows_that_they_append(spark, tmp_path):
    # Made-up messages for the test.
    lines = [{"type": "SCHEMA", "stream": "known", "key_properties": [], "schema": {"type": "object", "properties": {"a": {"type": "integer"}}}},
             {"type": "RECORD", "stream": "known", "record": {"a": 1}}, {"type": "RECORD", "stream": "bare", "record": {"a": 2, "b c": "x"}}]
    feed_frame(spark, [json.dumps(line) for line in lines]).write.parquet(str(tmp_path / "feed_lines.parquet"))
    drop, filtered = '{"bare": null}', '{"bare": {"filter": "`b c` = \'x\'", "rename": {"b c": "d"}}}'
    settings = [(1, "t1", ["known"], None, None, None), (2, "t2", ["known", "bare"], None, None, None), (3, "t2", ["known", "bare"], drop, None, None),
                (4, "t4", ["known", "absent"], None, None, None), (5, "t5", ["bare"], filtered, None, ["d"]), (6, "t6", ["known"], None, None, ["Month"]),
                (7, "t7", ["absent"], None, None, None)]
    spark.createDataFrame(settings, "config_id long, table_name string, streams array<string>, stream_maps string, flatten_max_depth int, "
                          "partition_by array<string>").write.parquet(str(tmp_path / "load_configs.parquet"))
    got = sorted(tuple(r) for r in run_all_load_configs(spark, str(tmp_path)).collect())
    assert got == [(1, "t1", "written", 1), (2, "t2", "written", 2), (3, "t2", "written", 1), (4, "t4", "written", 1), (5, "t5", "written", 1),
                   (6, "t6", "failed", None), (7, "t7", "written", 0)]
