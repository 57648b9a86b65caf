"""URL rules looked up in a sorted array of digests.

The rules' 64-bit digests lie sorted in one file, with their texts and verdicts beside them. Spark
ships the file to every executor, tasks map it into memory, and all URLs of a batch are probed
at once by binary search; a hit counts only if the stored text is the same. A list of hundreds
of millions of rules thus costs each executor its file, shared by all tasks, and no join.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The default rules: what to allow or block, from the widest to the narrowest.
DEFAULT_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
                 Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def digests(texts: Iterable[str]) -> np.ndarray:
    """Unsigned 64-bit xxHash of each text."""
    return np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts), np.uint64)


def write_index(rules: Iterable[Rule], path: str) -> None:
    """Write rules as a digest array with texts; of rules with equal host and path the last counts."""
    found = {r.host.lower() + r.path: r for r in rules}
    texts = list(found)
    keys = digests(texts)
    order = np.argsort(keys, kind="stable")
    stored = [f"{found[texts[k]].verdict}\t{texts[k]}".encode() for k in order]
    ends = np.cumsum([0, *map(len, stored)]).astype("<u8")
    lengths = np.array(sorted({len(r.path) for r in found.values()}), "<u8")
    with open(path, "wb") as f:
        for part in (np.array([len(texts), len(lengths)], "<u8"), lengths, keys[order].astype("<u8"), ends):
            f.write(part.tobytes())
        f.write(b"".join(stored))


class RuleIndex:
    """A memory-mapped index of rules."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count, lengths = data[:16].view("<u8").tolist()
        edges = np.cumsum([16, 8 * lengths, 8 * count, 8 * (count + 1)]).tolist()
        self.path_lengths = data[edges[0]:edges[1]].view("<u8").tolist()
        self._keys, self._ends = data[edges[1]:edges[2]].view("<u8"), data[edges[2]:edges[3]].view("<u8")
        self._stored = data[edges[3]:]

    def lookup(self, texts: list[str]) -> list[str | None]:
        """Each text's verdict, or None where no rule has exactly this host and path."""
        keys = digests(texts)
        at = np.searchsorted(self._keys, keys)
        out: list[str | None] = [None] * len(texts)
        for k in np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] == keys).tolist() if len(self._keys) else []:
            n = int(at[k])
            while n < len(self._keys) and self._keys[n] == keys[k]:  # texts may share a digest
                verdict, _, text = self._stored[int(self._ends[n]):int(self._ends[n + 1])].tobytes().decode().partition("\t")
                if text == texts[k]:
                    out[k] = verdict
                    break
                n += 1
        return out

    def candidates(self, host: str, path: str) -> list[str]:
        """Texts that a fitting rule can have, longest host and then longest path first."""
        labels = host.split(".") if host else []
        return [".".join(labels[a:]) + path[:n] for a in range(len(labels)) for n in reversed(self.path_lengths) if n <= len(path)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty where it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES, otherwise: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path; the
    longest one decides. Where none fits, ``rule`` is null and the verdict is ``otherwise``,
    as for null, empty and malformed URLs. Repeated rows and null keys keep their rows; other
    columns are ignored.
    """
    spark = pages.sparkSession
    name = None
    with tempfile.NamedTemporaryFile(prefix="url-rules-", suffix=".idx", delete=False) as f:
        name = f.name
    write_index(rules, name)
    spark.sparkContext.addFile(name)  # Spark copies it to every executor
    file = os.path.basename(name)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(file))
        for batch in batches:
            candidates = [index.candidates(h, p) for h, p in zip(*(batch.column(c).to_pylist() for c in ("host", "path")), strict=True)]
            found = iter(index.lookup([t for texts in candidates for t in texts]))
            hits = [[(t, v) for t, v in zip(texts, [next(found) for _ in texts], strict=True) if v] for texts in candidates]
            best = [max(h, key=lambda x: len(x[0])) if h else (None, otherwise) for h in hits]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.string())],
                                             names=[*batch.schema.names, "rule", "verdict"])

    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    kind = pages.schema[key].dataType.simpleString()
    return rows.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string").withColumnRenamed("key", key)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the default rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
