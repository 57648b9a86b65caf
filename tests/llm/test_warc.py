"""Pages written to web archives and read back."""

import random

import pytest
from pyspark.sql import functions as F

from lakeload.llm.warc import pages_through_archives, parse_record, payload_digest, read_archives, record_bytes


def test_pages_without_a_key_are_archived_too(spark, tmp_path):
    pages = [(1, "http://a.example/", "same"), (None, "http://b.example/", "same"), (None, "http://c.example/", "own"), (None, None, "own"), (2, None, "same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    same, own = payload_digest(b"same"), payload_digest(b"own")
    got = sorted(map(tuple, pages_through_archives(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(1, 4, same, "response", None), (2, 4, same, "revisit", 1), (None, 4, same, "revisit", 1),
                          (None, 3, own, "response", None), (None, 3, own, "response", None)], key=str)


def test_only_http_records_have_http_headers():
    def read(kind, content_type, block):
        return parse_record(b"WARC/1.1\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
                            % (kind, content_type, len(block), block))

    text = b"First paragraph.\r\n\r\nSecond paragraph."
    for kind, content_type in [(b"conversion", b"text/plain"), (b"resource", b"text/html"), (b"warcinfo", b"application/warc-fields")]:
        record = read(kind, content_type, text)
        assert (record["payload"], record["payload_bytes"], record["payload_digest"]) == (text, len(text), payload_digest(text))
    assert read(b"response", b"Application/HTTP; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n" + text)["payload"] == text


def archive(records):
    return b"".join(record_bytes(f"urn:page:{name}", "http://a.example/", payload) for name, payload in records)


@pytest.mark.parametrize("split", [1000, 20_001, 70_000, 10**6])
def test_archives_inside_archives_stay_whole(spark, tmp_path, split):
    r = random.Random(1)
    inner = archive([(f"inner-{k}", r.randbytes(n)) for k, n in enumerate((10, 3000, 200, 9000, 50, 30_000, 70_000, 5))])
    pages = [("a", b"x" * 5000), ("b", inner), ("c", archive([("alone", b"tiny")])), ("d", r.randbytes(100_000)), ("e", inner[:40_000]), ("f", b"")]
    path = tmp_path / "outer.warc.gz"
    path.write_bytes(archive(pages))
    listed = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size long")
    read = read_archives(listed, str(tmp_path), split)
    assert sorted((x.record_id.removeprefix("urn:page:"), bytes(x.payload)) for x in read.collect()) == pages
    assert read_archives(listed.limit(0), str(tmp_path), split).count() == 0


def test_every_split_has_a_task(spark, tmp_path):
    path = tmp_path / "pages.warc.gz"
    path.write_bytes(archive([(str(k), random.Random(k).randbytes(20_000)) for k in range(40)]))
    listed = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size long")
    tasks = read_archives(listed, str(tmp_path), 50_000).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 6
