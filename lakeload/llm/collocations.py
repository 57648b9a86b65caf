"""Phrases whose words keep together, mined shard by shard.

A phrase that occurs often enough in the whole corpus must reach its share of that number in at
least one of a few shards. So each shard is mined completely at a proportionally lower limit, the
phrases that are frequent somewhere are united, and only these are counted in the whole corpus,
now by their full wording. One-word and two-word phrases are mined first; a longer phrase is only
looked at if both of its shorter parts are frequent in some shard.

Shards are dealt over all tasks. Mining sends 64-bit hashes through the shuffle, already summed for
each block of texts, and what it finds travels to the counting tasks as one bit map of fixed
size. A chance hit there costs a row that the count then drops, never a wrong number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import balanced
from lakeload.llm.shingles import mix
from lakeload.llm.storage import Workspace

#: Characters that end a piece of text, which no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
#: Bytes of text whose phrases a task counts at a time, and bytes that it splits into words at a time.
BLOCK_BYTES, SLICE_BYTES = 20_000_000, 2_000_000
#: Bits of the map of phrases that are frequent in some shard (16 MB).
MAP_BITS = 1 << 27
SHARDS = 2


def coded(texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """The texts' words as numbers that index the returned list; 0 stands between pieces."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]  # never a word itself, so it can stand for a break
    parts = []
    for text in texts:
        data, start = text.encode().lower().translate(_TO_BREAK), 0
        while start < len(data):
            end = data.find(b" ", start + SLICE_BYTES) if len(data) - start > SLICE_BYTES else -1
            end = len(data) if end < 0 else end
            words = data[start:end].replace(b".", b" . ").split()
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            start = end
        parts.append(np.zeros(1, np.int64))
    return np.concatenate(parts), list(numbers)


class FrequentMap:
    """A bit for each hash of a phrase that is frequent in some shard."""

    def __init__(self, words: np.ndarray):
        self._words = words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(MAP_BITS - 1)
        return (self._words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def phrases(codes: np.ndarray, words: list[bytes], language: str, longest: int, frequent: FrequentMap | None,
            known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first places, counts and hashes of the distinct phrases.

    Phrases of up to ``known`` words, and those that hold one, are left out unless they are ``frequent``.
    """
    seed = xxhash.xxh64_intdigest(language)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
    held = codes  # at each place, the number of the phrase that starts there; 0 if there is none
    for length in range(1, longest + 1):
        if length > 1:
            at = np.flatnonzero((held[:-1] > 0) & (held[1:] > 0)) if len(held) > 1 else np.zeros(0, np.int64)
            key = held[at] * len(words) + codes[at + length - 1]
        else:
            at = np.flatnonzero(codes)
            key = codes[at]
        _, first, number, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        hashed = np.zeros(len(first), np.uint64)
        for k in range(length):
            hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + hashes[codes[first + k]])
        number = number + 1
        if frequent is not None and length <= known:
            good = frequent.has(hashed)
            number = np.where(good[number - 1], number, 0)
            first, counts, hashed = first[good], counts[good], hashed[good]
        held = np.zeros(len(codes), np.int64)
        held[at] = number
        yield length, first, counts, hashed


def mine(rows: DataFrame, lengths: range, local_support: int, frequent: FrequentMap | None, workspace: Workspace) -> DataFrame:
    """Hashes (column ``phrase``) of all phrases of these lengths that reach ``local_support`` in some shard."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() % SHARDS
        for language, codes, words in blocks(batches):
            for length, _, counts, hashed in phrases(codes, words, language, lengths[-1], shared.value, lengths[0] - 1):
                if length in lengths:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(counts), shard, np.int32)), pa.array(hashed.view(np.int64)), pa.array(counts)], names=["shard", "phrase", "n"])

    # Tasks have summed their blocks, so summing again before the shuffle would only take memory.
    found = rows.mapInArrow(scan, "shard int, phrase long, n long").repartition("phrase")
    local = found.groupBy("phrase", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= local_support)
    return workspace.save(local.select("phrase").distinct(), "frequent-somewhere")


def mapped(found: list[DataFrame]) -> FrequentMap:
    """The bit map of mined phrases; at most ``MAP_BITS / 64`` numbers reach the driver."""
    words = np.zeros(MAP_BITS // 64, np.uint64)
    for phrases_found in found:
        bit = F.col("phrase").bitwiseAND(F.lit(MAP_BITS - 1))
        packed = (phrases_found.groupBy(F.shiftright(bit, 6).alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast((phrase & 63) as int))")).alias("bits")).toArrow())
        words[packed.column("word").to_numpy()] |= packed.column("bits").to_numpy().view(np.uint64)
    return FrequentMap(words)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Blocks of bounded size, one for each language in them, as the language and its coded words."""
    for batch in balanced(batches, "text", BLOCK_BYTES):
        texts: dict[str, list[str]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            texts.setdefault(language, []).append(text)
        for language, group in texts.items():
            yield language, *coded(group)


def count_everywhere(rows: DataFrame, frequent: FrequentMap, longest: int) -> DataFrame:
    """``lang, phrase, words, n``: counts of mined phrases, and of all words in rows with a null phrase."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(language: str, texts: list, length: int, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([language] * len(texts), pa.string()), pa.array(texts, pa.string()),
                                               pa.array(np.full(len(texts), length, np.int32)), pa.array(counts)], names=["lang", "phrase", "words", "n"])

        for language, codes, words in blocks(batches):
            yield table(language, [None], 0, np.array([np.count_nonzero(codes)], np.int64))
            for length, first, counts, _ in phrases(codes, words, language, longest, shared.value, longest):
                texts = [b" ".join([words[c] for c in row]).decode() for row in codes[first[:, None] + np.arange(length)].tolist()]
                yield table(language, texts, length, counts)

    return rows.mapInArrow(scan, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def exact(count: Column) -> Column:
    """A count as a decimal: of counts below 10**16, products of two and a factor of a million stay exact."""
    return count.cast("decimal(16,0)")


def collocations(docs: DataFrame, support: int = 10, longest: int = 3, most: int = 2000, absorbed: int = 50,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words within a piece of text and ``a >= support`` occurrences. Cut in
    two, its parts occur ``l`` and ``r`` times, and its score is a million times ``a * a / (l * r)``,
    rounded down, for the cut that scores least (of equal ones, the first). ``n`` counts the
    language's words. A phrase goes if a longer one that holds it has at least ``absorbed`` % of
    its occurrences. Each language returns its ``most`` best by score, occurrences and wording.

    A-Z are lower-cased. A null language is ``und``; null and empty texts have no words; repeated rows
    count every time. An empty table gives no rows. Other columns are ignored.
    """
    spark, workspace = docs.sparkSession, Workspace(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    local_support = -(-support // SHARDS)
    found = [mine(rows, range(1, min(longest, 2) + 1), local_support, None, workspace)]
    for length in range(3, longest + 1):
        found.append(mine(rows, range(length, length + 1), local_support, mapped(found), workspace))
    counted = workspace.save(count_everywhere(rows, mapped(found), longest).where((F.col("n") >= support) | F.col("phrase").isNull()), "phrases")

    known = counted.where("phrase is not null")
    several = known.where("words > 1").withColumn("parts", F.split("phrase", " "))
    joined = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "parts", "words")
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = lambda name, count_name: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count_name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    a, l, r = exact(F.col("a")), exact(F.col("l")), exact(F.col("r"))
    cuts = cuts.withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", l * r).withColumn("score", F.expr("top div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = several.where("words > 2").select("lang", "n", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inside = inside.select("lang", "n", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    inside = inside.groupBy("lang", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    ranked = lambda table, *group: table.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    # The best of a language are among the best of its parts, so no task sorts a whole language.
    some = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    top = ranked(ranked(left.withColumn("some", some), "lang", "some").drop("rank"), "lang")
    totals = counted.where("phrase is null").select("lang", "n")
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
