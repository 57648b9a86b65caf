"""Web archives (WARC 1.1, one gzip member for each record) written and read by many tasks.

Reading splits files at any byte: a task scans its range for the bytes that open a gzip
member, takes a candidate for real only if it and what follows decode to WARC records, and reads
every record that starts inside its range, to its end. No index is needed and one large file serves
many tasks. Archives that lie inside a record of another archive stay part of that record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.storage import new_path

#: Most bytes that a gzip member can hold as they are, without a mark between them.
STORED_BLOCK = 65_535
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
#: Bytes of an archive that one task reads, by default.
SPLIT_BYTES = 32 << 20
#: Most tasks that read archives; beyond, a task reads several splits.
MOST_TASKS = 100_000
#: What record ids made from a page's key begin with.
PAGE = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One compressed record: a response, or a revisit of ``refers_to`` without its payload."""
    http = HTTP % len(payload)
    block = http + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, uri, payload, refers_to`` rows, one archive for each task with rows.

    Returns the archives' ``path`` and ``size``; evaluate it once. A task that is repeated writes
    a file of its own, and only the successful attempt's file is returned. ``folder`` is a path
    or URI that pyarrow's file systems reach from every executor.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "refers_to")), strict=True):
                    size += out.write(record_bytes(*(v.as_py() for v in row)))
        if size:
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return records.select("record_id", F.coalesce("uri", F.lit("")).alias("uri"), F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to"
                          ).mapInArrow(write, "path string, size long")


class Members:
    """The gzip members of a file that start in a range of its bytes."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._start, self._end, self._size = file, start, end, file.size()

    def _decode(self, at: int) -> Iterator[bytes]:
        """The member's content piece by piece; ``self.after`` is then where it ended."""
        decoder, place = zlib.decompressobj(wbits=31), at
        self._file.seek(at)
        while not decoder.eof:
            data = self._file.read(READ_BYTES)
            if not data:
                raise zlib.error("the file ends inside a member")
            place += len(data)
            yield decoder.decompress(data)
        self.after = place - len(decoder.unused_data)

    def _opens_record(self, at: int) -> bool:
        decoder = zlib.decompressobj(wbits=31)
        self._file.seek(at)
        try:
            return decoder.decompress(self._file.read(4096), 5) == b"WARC/"
        except zlib.error:
            return False

    def _is_real(self, at: int) -> bool:
        """Whether a member of this file starts here, not one of an archive inside a record.

        Such an archive's bytes can stand in the file as they are, but for one block at most. So records
        that follow each other for longer, or up to the file's end, are the file's own.
        """
        place = at
        while place - at <= STORED_BLOCK and place < self._size:
            try:
                if not self._opens_record(place):
                    return False
                for _ in self._decode(place):
                    pass
            except zlib.error:
                return False
            place = self.after
        return True

    def _next(self, at: int) -> int | None:
        """The first record's start from ``at`` on and before the end of the range."""
        while at < self._end:
            self._file.seek(at)
            data = self._file.read(min(READ_BYTES, self._end - at) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            while found >= 0:
                if self._is_real(at + found):
                    return at + found
                found = data.find(MAGIC, found + 1)
            at += READ_BYTES
        return None

    def __iter__(self) -> Iterator[bytes]:
        at = self._next(self._start)
        while at is not None:
            yield b"".join(self._decode(at))
            at = self.after if self.after < self._end and self._opens_record(self.after) else self._next(self.after)


def parse_record(member: bytes) -> dict:
    """A record's fields; a revisit has its original's payload length and digest but no payload.

    The payload of an HTTP record is what follows its HTTP headers, that of any other its whole block.
    """
    header, _, rest = member.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    is_http = fields.get("content-type", "").partition(";")[0].strip().lower() == "application/http"
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    kind = fields["warc-type"]
    length = len(payload)
    if kind == "revisit":
        length = next((int(line[15:]) for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")), 0)
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_bytes": length,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else payload_digest(payload),
            "payload": None if kind == "revisit" else payload}


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of archives listed by ``path`` and ``size`` (paths as ``write_archives`` gives them).

    Columns: ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if asked for, ``payload``. An empty list gives no rows.
    """
    columns = {"record_id": pa.string(), "record_type": pa.string(), "uri": pa.string(), "refers_to": pa.string(),
               "payload_bytes": pa.int64(), "payload_digest": pa.string(), **({"payload": pa.binary()} if with_payload else {})}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as file:
                    held: list[dict] = []
                    weight = 0
                    for member in Members(file, start, min(start + split_bytes, size)):
                        record = parse_record(member)
                        held.append({k: record[k] for k in columns})
                        weight += 500 + with_payload * len(member)
                        if weight > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(columns))
                            held, weight = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, pa.schema(columns))

    splits = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"), "size")
    schema = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string" + ", payload binary" * with_payload
    count = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1
    # With their number given, Spark doesn't join the splits' few bytes into one task.
    return splits.repartition(min(int(count), MOST_TASKS), "path", "start").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Records for pages: the smallest key of equal payloads responds, the others revisit it.

    A null page is an empty payload. Rows that repeat the smallest key all respond. Pages with a
    null key get a generated record id; they revisit a page with a key, if one has their payload.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("sha1", "first")
    name = lambda column: F.concat(F.lit(PAGE), column.cast("string"))
    later = F.col("key").isNull() | (F.col("first") < F.col("key"))
    return rows.join(first, "sha1", "left").select(
        F.coalesce(name(F.col("key")), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))).alias("record_id"), "uri", "payload",
        F.when(later, name(F.col("first"))).alias("refers_to"))


def pages_through_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and return what reading them back gives."""
    out = new_path(spark, "archives")
    written = write_archives(archive_pages(spark.read.parquet(f"{folder}/pages.parquet")), out)
    listed = new_path(spark, "archive-list")
    written.write.parquet(listed)
    records = read_archives(spark.read.schema(written.schema).parquet(listed), out, with_payload=False)
    page = lambda column: F.when(column.startswith(PAGE), F.substring_index(column, ":", -1).cast("long"))
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))
