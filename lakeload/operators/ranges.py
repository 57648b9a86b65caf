"""Latest-marker lookup within ordered groups, without one task per group.

Many questions about a feed are "as of" questions: which SCHEMA message governs this
record, which STATE segment does it fall in. Markers (SCHEMA or STATE lines) split each
group (a file delivery, or a delivery and stream) into half-open intervals of line
numbers. A window over the whole group would put a whole delivery into one task, and one
backfill delivery can hold a large share of all lines. Instead:

1. markers are numbered and linked to their successor with windows over *bins* of line
   numbers, plus a tiny window over each group's bins to carry across bin borders;
2. each interval is expanded to the bins it covers and equi-joined with the rows on
   (group, bin), then filtered to the interval. The join is an ordinary shuffle join
   (broadcast when adaptive execution measures the interval side as small), and a hot
   (group, bin) is split by adaptive skew-join handling.

Marker copies (repeated lines) collapse in a partial aggregation before any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN_WIDTH = 4096
_LOW = -(2**62)


def number_markers(markers: DataFrame, group_cols: list[str], pos: str, payload: list[str],
                   bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Distinct markers with ``_ord`` (1-based rank in group) and ``_next`` (next marker pos).

    Markers repeated at the same position are kept once (the first payload by value).
    """
    m = markers.select(*group_cols, pos, *payload)
    m = (m.groupBy(*group_cols, pos).agg(*[F.min(c).alias(c) for c in payload]) if payload
         else m.distinct())
    m = m.withColumn("_bin", F.floor(F.col(pos) / bin_width))
    w_in = Window.partitionBy(*group_cols, "_bin").orderBy(pos)
    m = (m.withColumn("_next_in", F.lead(pos).over(w_in))
          .withColumn("_rank_in", F.row_number().over(w_in)))
    bins = m.groupBy(*group_cols, "_bin").agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(*group_cols).orderBy("_bin")
    bins = (bins.withColumn("_next_bin_first", F.lead("_first").over(w_b))
                .withColumn("_before", F.coalesce(
                    F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (m.join(bins, [*group_cols, "_bin"])
             .select(*group_cols, pos, *payload,
                     F.coalesce("_next_in", "_next_bin_first").alias("_next"),
                     (F.col("_before") + F.col("_rank_in")).cast("long").alias("_ord")))


def latest_marker(rows: DataFrame, markers: DataFrame, group_cols: list[str], pos: str,
                  payload: list[str], prefix: str = "m", bin_width: int = DEFAULT_BIN_WIDTH,
                  extent: DataFrame | None = None) -> DataFrame:
    """Attach to every row the latest marker strictly before it in its group.

    Adds ``{prefix}_pos`` (the marker's position, NULL if none), ``{prefix}_ord`` (how many
    markers precede the row, 0 if none), ``{prefix}_next`` (position of the first marker
    after the row, NULL if none) and the marker's payload columns (NULL if none).
    Rows are never dropped or duplicated. ``extent`` may name a cheaper source of the groups'
    first and last positions: any rows that cover ``rows`` and have some of the group columns.
    """
    nm = number_markers(markers, group_cols, pos, payload, bin_width)
    # The leading interval, before a group's first marker.
    lead = (nm.where(F.col("_ord") == 1)
              .select(*group_cols, F.lit(_LOW).alias(pos),
                      *[F.lit(None).cast(markers.schema[c].dataType).alias(c) for c in payload],
                      F.col(pos).alias("_next"), F.lit(0).cast("long").alias("_ord")))
    intervals = nm.unionByName(lead)
    extent = rows if extent is None else extent
    shared = [c for c in group_cols if c in extent.columns]
    bounds = extent.groupBy(*shared).agg(F.min(pos).alias("_rmin"), F.max(pos).alias("_rmax"))
    lo = F.greatest(F.col(pos) + 1, F.col("_rmin"))
    hi = F.least(F.coalesce(F.col("_next") - 1, F.col("_rmax")), F.col("_rmax"))
    iv = (intervals.join(bounds, shared)
          .where(lo <= hi)
          .select(*group_cols,
                  F.explode(F.sequence(F.floor(lo / bin_width), F.floor(hi / bin_width))).alias("_bin"),
                  F.when(F.col(pos) != _LOW, F.col(pos)).alias(f"{prefix}_pos"),
                  F.col(pos).alias("_start"), "_next", "_ord", *payload))
    iv = iv.withColumnRenamed("_next", f"{prefix}_next").withColumnRenamed("_ord", f"{prefix}_ord")
    for c in payload:
        iv = iv.withColumnRenamed(c, f"_{prefix}_{c}")
    r = rows.withColumn("_bin", F.floor(F.col(pos) / bin_width))
    cond = [r[g] == iv[g] for g in group_cols] + [
        r["_bin"] == iv["_bin"], r[pos] > iv["_start"],
        iv[f"{prefix}_next"].isNull() | (r[pos] < iv[f"{prefix}_next"])]
    joined = r.join(iv, cond, "left")
    out_cols = [r[c] for c in rows.columns] + [
        iv[f"{prefix}_pos"], F.coalesce(iv[f"{prefix}_ord"], F.lit(0)).alias(f"{prefix}_ord"),
        iv[f"{prefix}_next"]] + [iv[f"_{prefix}_{c}"].alias(c) for c in payload]
    return joined.select(*out_cols)


def prefix_sum(rows: DataFrame, group_cols: list[str], pos: str, value: str, out: str = "_before",
               bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the group with a smaller ``pos``.

    Two levels, like :func:`number_markers`: per-bin totals carried across bins by a small
    window over each group's bins, plus a running sum inside each bin.
    """
    r = rows.withColumn("_bin", F.floor(F.col(pos) / bin_width))
    w_in = Window.partitionBy(*group_cols, "_bin").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    bins = r.groupBy(*group_cols, "_bin").agg(F.sum(value).alias("_tot"))
    w_b = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_carry", F.coalesce(F.sum("_tot").over(w_b), F.lit(0))).drop("_tot")
    return (r.join(bins, [*group_cols, "_bin"])
             .withColumn(out, (F.col("_carry") + F.col("_in")).cast("long"))
             .drop("_bin", "_in", "_carry"))
