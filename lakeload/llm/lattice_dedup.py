"""Near-duplicate embeddings by lattice hashing.

Several tables each project the unit vectors onto eight random directions and round the result
to the nearest point of the E8 lattice, the densest packing in eight dimensions. Vectors of
small angle mostly land in the same or a neighbouring cell: every vector is stored under its
own cell and looks in the nearest ones around it. Pairs that meet are confirmed by their
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.components import components
from lakeload.llm.shingles import mix
from lakeload.llm.storage import Workspace

#: Tables, cells that a vector looks in beside its own, and the scale of projections against the lattice.
#: One table misses about 4 % of pairs with a cosine of 0.98, all five about 1 in 10 million.
TABLES, PROBES, SCALE = 5, 8, 1.0
#: Numbers of each side that are compared at a time.
PAIR_NUMBERS = 1_000_000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row, doubled so that all coordinates are integers.

    E8 is the union of D8 (integers with an even sum) and D8 shifted by one half everywhere.
    """
    best, least = None, None
    for shift in (0.0, 0.5):
        x = points - shift
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        gap = x[odd] - near[odd]
        worst = np.abs(gap).argmax(axis=1)  # rounding this coordinate the other way costs least
        near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
        distance = ((x - near) ** 2).sum(axis=1)
        doubled = (2 * near + 2 * shift).astype(np.int64)
        if best is None:
            best, least = doubled, distance
        else:
            best = np.where((distance < least)[:, None], doubled, best)
    return best


def short_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled: the steps from a cell to its neighbours."""
    halves = np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T
    halves = halves[(halves < 0).sum(axis=1) % 2 == 0]
    pairs = []
    for i in range(8):
        for j in range(i):
            for a in (-2, 2):
                for b in (-2, 2):
                    v = np.zeros(8, np.int64)
                    v[i], v[j] = a, b
                    pairs.append(v)
    return np.concatenate([pairs, halves]).astype(np.int64)


def cells(units: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Hashes of each unit vector's own cell (first column) and of its ``probes`` nearest neighbours."""
    random = np.random.default_rng([8, table])
    points = units @ random.standard_normal((units.shape[1], 8)) * SCALE + random.random(8)
    own = nearest_e8(points)
    steps = short_vectors()
    toward = (2 * points - own) @ steps.T  # the larger, the nearer is the cell in that direction
    nearest = np.argpartition(-toward, probes, axis=1)[:, :probes]
    around = np.concatenate([own[:, None, :], own[:, None, :] + steps[nearest]], axis=1)
    key = np.full(around.shape[:2], table, np.uint64)
    for k in range(8):
        key = mix(key * np.uint64(31) + around[:, :, k].astype(np.uint64))
    return key.view(np.int64)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of vectors, many pairs at a time; -1 where their lengths differ."""
    lengths = np.array([len(x) if len(x) == len(y) else -1 for x, y in zip(a, b, strict=True)], np.int64)
    out = np.full(len(a), -1.0)
    for length in np.unique(lengths[lengths > 0]):
        pairs = np.flatnonzero(lengths == length)
        for some in np.array_split(pairs, -(-len(pairs) * length // PAIR_NUMBERS)):
            x, y = (np.stack(v[some]) for v in (a, b))
            x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
            out[some] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return out


def near_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link if they have the same label and their cosine is at least ``least``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest key reachable by
    links, itself included, and ``kept`` marks that row. Equal vectors link with each other.

    Rows with a null label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing. Vectors of different lengths never link. Rows that repeat a
    key count as separate rows. A row with a null key links with nothing, has no component and
    is kept. Other columns are ignored. Keys are integers.
    """
    workspace = Workspace(vectors.sparkSession)
    v = F.col(vector).cast("array<double>")
    sound = (F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(v) > 0)
             & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    rows = workspace.save(vectors.select(
        F.col(key).cast("long").alias("key"),
        F.when(F.coalesce(sound, F.lit(False)), F.struct(F.col(label).alias("label"), v.alias("v"))).alias("same")), "vectors")

    # Equal vectors of a label are one node with a weight, however many they are.
    nodes = workspace.save(rows.where("same is not null").groupBy("same").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
                           .select("node", "copies", "same.label", "same.v", "same"), "nodes")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("node").to_numpy()
            by_length: dict[int, list[int]] = {}
            found = batch.column("v").to_pylist()
            for k, x in enumerate(found):
                by_length.setdefault(len(x), []).append(k)
            for rows_of in by_length.values():
                for some in (rows_of[a:a + 2_000] for a in range(0, len(rows_of), 2_000)):
                    units = np.array([found[k] for k in some])
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    for table in range(TABLES):
                        keys = cells(units, table, PROBES)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(ids[some], PROBES + 1)), pa.array(keys.ravel()), pa.array(np.tile(np.arange(PROBES + 1) == 0, len(some)))],
                            names=["node", "cell", "own"])

    looks = workspace.save(nodes.select("node", "v").mapInArrow(look, "node long, cell long, own boolean").join(
        nodes.select("node", "label"), "node"), "cells")
    stored = looks.where("own").select(F.col("node").alias("b"), "cell", "label")
    met = (looks.join(stored, ["cell", "label"]).where("node <> b")
           .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(cosines(a.to_numpy(), b.to_numpy()))

    one = nodes.select(F.col("node").alias("a"), F.col("v").alias("va"), F.col("copies").alias("a_copies"))
    two = nodes.select(F.col("node").alias("b"), F.col("v").alias("vb"), F.col("copies").alias("b_copies"))
    links = workspace.save(met.join(one, "a").join(two, "b").where(cosine("va", "vb") >= least).select("a", "b", "a_copies", "b_copies"), "near-vectors")

    joined = components(links, workspace)
    others = (links.select(F.col("a").alias("node"), F.col("b_copies").alias("n")).union(links.select("b", "a_copies"))
              .groupBy("node").agg(F.sum("n").alias("n")))
    groups = (nodes.join(joined, "node", "left").join(others, "node", "left")
              .select("same", F.coalesce("component", "node").alias("group"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(groups, "same", "left")
            .select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies of the same label and its group."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
