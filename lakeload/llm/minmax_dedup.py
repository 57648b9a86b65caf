"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingles gives two signature values, its minimum and its maximum, so
half as many hash evaluations give signatures of the same length. Bands of the signature
put similar documents into common buckets. Links are confirmed on full shingle sets:

1. Documents with equal sets are one node from the start, however many they are.
2. Nodes that share a bucket, directly or through others, form a family.
3. A family's texts meet in blocks of bounded size, every two of its blocks once. A block
   compares whole sets and returns the links that connect its documents, never all pairs.

The lower the limit, the shorter the bands: a pair at the limit shares no bucket with a
probability of less than one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.components import components
from lakeload.llm.encoding import balanced
from lakeload.llm.shingles import Shingler, mix
from lakeload.llm.storage import Workspace

PERMUTATIONS = 64
GROUP_BYTES = 1_000_000
#: Most shingles and documents that a block of a family has, on average.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 500


def band_rows(percent: int) -> int:
    """The most signature values in a band with which hardly any pair of ``percent`` % similarity is missed."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (2 * PERMUTATIONS // rows)
    return max((rows for rows in range(1, 9) if missed(rows) < 1e-6), default=1)


def band_keys(hashes: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """Bucket keys, a row for each set and a column for each band of ``rows`` values; ``sizes`` cut ``hashes`` into sets."""
    random = np.random.default_rng(8_128)
    factors, shifts = random.integers(0, 2**63, (2, PERMUTATIONS), dtype=np.uint64)
    starts = np.cumsum(sizes) - sizes
    signature = np.empty((len(sizes), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = hashes * (factors[k] * np.uint64(2) + np.uint64(1)) + shifts[k]
        permuted ^= permuted >> np.uint64(32)
        signature[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    keys = np.empty((len(sizes), 2 * PERMUTATIONS // rows), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(len(sizes), band, np.uint64)
        for value in signature[:, band * rows:(band + 1) * rows].T:
            key = mix(key * np.uint64(31) + value)
        keys[:, band] = key
    return keys.view(np.int64)


def connecting_links(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by a chain of similarities of at least ``percent`` %."""
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    starts = np.cumsum(sizes) - sizes
    parts = [tokens[starts[k]:starts[k] + sizes[k]] for k in range(len(sets))]
    marked = np.zeros(int(tokens.max()) + 1, np.int64)
    waiting, links = list(order), []
    while waiting:
        front = [waiting.pop(0)]
        while front and waiting:
            k = front.pop()
            near = [j for j in waiting if 100 * min(sizes[j], sizes[k]) >= percent * max(sizes[j], sizes[k])]
            if not near:
                continue
            marked[parts[k]] = 1
            common = np.add.reduceat(marked[np.concatenate([parts[j] for j in near])], np.cumsum([0, *(sizes[j] for j in near[:-1])]))
            marked[parts[k]] = 0
            linked = {j for j, c in zip(near, common.tolist(), strict=True) if 100 * c >= percent * (sizes[j] + sizes[k] - c)}
            links += [(keys[k], keys[j]) for j in linked]
            front += linked
            waiting = [j for j in waiting if j not in linked]
    return links


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` %. ``component_id`` is the smallest key that a document
    reaches by links, itself included; ``kept`` marks that document.

    A text with fewer words is one shingle. Null, empty and blank texts have none and link
    with nothing. Every row is a document of its own: rows that repeat a key link by their
    texts only, and one of the rows with a group's smallest key is kept. A null key comes
    after all others, so only groups without any key have no component id. Other columns are
    ignored. Keys are integers.
    """
    return _grouped(docs, percent, words, key, text).select(F.col("key").alias(key), "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, percent: int, words: int, key: str, text: str) -> DataFrame:
    """As ``near_duplicates``, also with ``text_hash``, which tells rows of one key apart."""
    workspace = Workspace(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in balanced(batches, "text", GROUP_BYTES):
            sets = list(shingler.sets(batch.column("text").to_pylist()))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            bands: list[np.ndarray | None] = [None] * len(sets)
            if len(full):
                for k, row in zip(full.tolist(), band_keys(np.concatenate(sets), sizes[full], band_rows(percent)), strict=True):
                    bands[k] = row
            same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "key", "text_hash")), pa.array(sizes), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["row", "key", "text_hash", "n_shingles", "same", "bands"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # Rows are numbered once, in the stored signatures; their texts are found again by key and hash.
    signed = workspace.save(rows.withColumn("row", F.monotonically_increasing_id()).select("row", "key", "text_hash", "text").mapInArrow(
        sign, "row long, key long, text_hash long, n_shingles long, same binary, bands array<long>"), "signatures")

    linkable = signed.where("same is not null")
    nodes = linkable.groupBy("same").agg(F.min("row").alias("node"))  # documents with equal sets
    chosen = linkable.join(nodes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    bands = chosen.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("band", "hub")
    families = components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")), workspace)

    hubs = families.select(F.col("component").alias("node"), "component").distinct()
    members = families.union(hubs).withColumnRenamed("component", "family")
    links = _confirmed(rows, chosen, members, percent, words, workspace)
    joined = components(links, workspace).withColumnRenamed("node", "other")
    groups = nodes.join(joined, nodes.node == joined.other, "left").select("same", F.coalesce("component", "node").alias("group"))
    placed = workspace.save(signed.select("row", "key", "text_hash", "n_shingles", "same").join(groups, "same", "left")
                            .select("row", "key", "text_hash", "n_shingles", F.coalesce("group", "row").alias("group")), "placed")
    # The smallest key of each group; groups of one row need no look-up.
    first = F.min(F.struct(F.col("key").isNull(), "key", "row"))
    several = placed.groupBy("group").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1").select("group", "first.key", "first.row")
    several = several.toDF("group", "least", "chosen")
    return placed.join(several, "group", "left").select(
        "key", "text_hash", "n_shingles", F.when(F.col("chosen").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"),
        (F.coalesce("chosen", "row") == F.col("row")).alias("kept"))


def _confirmed(rows: DataFrame, chosen: DataFrame, members: DataFrame, percent: int, words: int, workspace: Workspace) -> DataFrame:
    """Links between the members of each family, confirmed on whole shingle sets."""
    members = members.join(chosen.select("node", "key", "text_hash", "n_shingles"), "node")
    sizes = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (members.join(sizes, "family").withColumn("own", own.cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("blocks = 1 or own <> other")  # two blocks meet with all of their documents
              .select("node", "key", "text_hash", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def link(group: pa.Table) -> pa.Table:
        texts = dict(zip(group.column("node").to_pylist(), group.column("text").to_pylist(), strict=True))
        pairs = connecting_links(list(texts), list(Shingler(words).sets(list(texts.values()))), percent)
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    same = [placed["key"].eqNullSafe(rows["key"]), placed["text_hash"] == rows["text_hash"]]
    texts = placed.join(rows, same).select("node", "text", "family", "i", "j")  # repeated rows bring the same text again
    return workspace.save(texts.groupBy("family", "i", "j").applyInArrow(link, "a long, b long"), "near-links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each group of near copies, its first by key; columns are unchanged.

    Of rows that repeat both key and text, one stays. Rows without words link with nothing and stay.
    """
    grouped = _grouped(docs, options.get("percent", 85), options.get("words", 3), key, text)
    counts = grouped.groupBy("key", "text_hash").agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"), F.max("n_shingles").alias("_size"))
    odd = counts.where("not _kept or (_rows > 1 and _size > 0)").select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), "_kept")
    # Few rows repeat both, so they alone are compared with each other.
    hashed = F.xxhash64(F.coalesce(docs[text], F.lit("")))
    same = lambda other: docs[key].cast("long").eqNullSafe(other["_key"]) & (hashed == other["_hash"])
    again = odd.where("_kept")
    once = docs.join(again, same(again)).dropDuplicates(["_key", "_hash"]).select(*docs.columns)
    return docs.join(odd, same(odd), "left_anti").unionByName(once)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
