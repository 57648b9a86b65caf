"""Whitened embeddings: uncorrelated components of equal variance, by distributed block matrices.

Centred rows are indexed into a ``BlockMatrix``. Its transpose times itself gives the scatter
matrix, which is as wide as the vectors and is decomposed on the driver; a second block
multiplication by the whitening matrix projects every row. The middle dimension of the first product is
split, so no task receives all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.storage import Workspace

#: Rows of a matrix block.
BLOCK_ROWS = 4096
#: Vectors are fitted as whole numbers: 1024 times an entry, rounded down, plus this shift.
STEPS, SHIFT = 1024, 100_000
#: Entries of this size or more count as infinite; all others are exact as whole numbers.
LARGEST = float(1 << 40)


def whole_numbers(vector: Column) -> Column:
    """The entries as bigints, or NULL if one is null, not finite or too large."""
    v = vector.cast("array<double>")
    sound = (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(v, lambda c: F.floor(c * STEPS).cast("long") + SHIFT))


def indexed(rows: DataFrame) -> DataFrame:
    """``rows`` (a stored table with ``place`` from ``monotonically_increasing_id``) with ``index``: 0, 1, 2 and so on."""
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row for each partition
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    order = F.row_number().over(Window.partitionBy("part").orderBy("place"))
    # Left-out vectors leave gaps in a partition's numbers, so places are counted again.
    return (rows.withColumn("part", part).withColumn("order", order)
            .join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
            .withColumn("index", F.col("before") + F.col("order") - 1).drop("part", "order", "before", "place"))


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """The arrays in ``row`` as the rows ``index`` of a block matrix."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix's transpose times itself, summed over ``tasks`` groups of row blocks."""
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``index`` and ``whitened``: every row times ``onto``."""
    spark = SparkSession.active()
    width, kept = onto.shape
    factor = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, onto.ravel(order="F")))], 1), width, kept)
    rows = callMLlibFunc("getIndexedRows", matrix.multiply(factor).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select("index", vector_to_array("vector").alias("whitened"))


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The whitened components of every vector, by falling variance.

    Columns: ``key``; ``n``, the vectors fitted; ``deviation``, the exact squared distance from the mean
    times ``n * n``, as decimal(38,0); ``whitened``, an array of up to ``components`` numbers;
    ``explained``, each component's share of the variance; ``identity_error``, how far the
    covariance of ``whitened`` is from the identity at most.

    Vectors that are null, empty or hold a null, non-finite or huge entry are left out, as are those that
    have another length than most (of equally frequent lengths, the greatest counts). Repeated rows
    and repeated or null keys stay and count every time. Components without variance are 0
    everywhere, which shows in ``identity_error``. No vectors give no rows. Other columns are ignored.
    """
    spark, workspace = vectors.sparkSession, Workspace(vectors.sparkSession)
    sound = workspace.save(vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector)).alias("x"), F.monotonically_increasing_id().alias("place"))
                           .where("x is not null"), "whole-vectors")
    usual = sound.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).agg(F.max(F.struct("n", "width")).alias("usual")).first()["usual"]
    empty = f"key {vectors.schema[key].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if usual is None:
        return spark.createDataFrame([], empty).withColumnRenamed("key", key)
    n, width = usual
    fitted = sound.where(F.size("x") == width)
    sums = {r["at"]: r["s"] for r in fitted.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("s")).collect()}

    # n * x - S is exact; dividing it by n afterwards keeps the centred rows as precise as doubles can be.
    total = F.array(*(F.lit(sums[k]).cast("decimal(38,0)") for k in range(width)))
    apart = F.zip_with("x", total, lambda x, s: (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s).cast("decimal(38,0)"))
    squared = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda done, d: (done + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = workspace.save(indexed(fitted).withColumn("apart", apart).select(
        "key", "index", squared.alias("deviation"), F.transform("apart", lambda d: d.cast("double") / n).alias("row")), "centred-vectors")

    matrix = block_matrix(centred, n, width)
    tasks = max(1, min(-(-n // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    variances, directions = np.linalg.eigh(scatter(matrix, tasks) / n)
    order = np.argsort(-variances, kind="stable")[:components]
    kept, whole = variances[order], variances.sum()
    real = kept > whole * width * np.finfo(float).eps
    scale = np.where(real, 1 / np.sqrt(np.where(real, kept, 1)), 0)
    white = workspace.save(projected(matrix, directions[:, order] * scale), "whitened")

    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    covariances = white.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, covariances, strict=True))
    explained = np.where(real, kept / (whole or 1), 0).tolist()
    return centred.join(white, "index").select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).alias("explained"), F.lit(float(error)).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components, a row for each."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                       F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")
