"""Connected components of a graph of any size.

Alternates two local steps until nothing changes: every node points its larger neighbours, then
its smaller ones, to the least node that it knows of. Minima are combined before rows are
shuffled, and every step's links are written, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.storage import Workspace


def components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """``node, component`` from ``links`` (columns ``a, b``); a component is named by its least node.

    That node itself has no row, nor has one that is linked with no other. Links of a node to itself, repeated links and links in both directions do no harm; links
    with a null end are left out.
    """
    now = workspace.save(_downwards(links.select("a", "b")), "links")
    state = None
    while state != (state := _state(now)):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = workspace.save(_downwards(both.join(least, "a").where("b > a").select("b", "least")), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        old, now = now, workspace.save(_downwards(small.select("b", "least").union(least)), "links")
        workspace.remove(old)
        workspace.remove(large)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller node."""
    links = links.toDF("a", "b").where("a <> b")
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
