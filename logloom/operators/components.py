"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch


def _towards_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Join every neighbour of a node to the smallest node around it.

    ``links`` holds (a, b).  With ``keep_larger_only`` just the neighbours
    larger than the node move, else all of them and the node itself.
    """
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(smallest, "a")
    if keep_larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select("a", F.col("low").alias("b"))
    ).where("a <> b")


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one link and is nobody's ``b``."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return counts.where(F.col("out") + F.col("in") > 1).where("out > 0").isEmpty()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b; no nulls).

    ``component`` is the smallest id that can be reached.  Alternates two
    steps, joining larger neighbours and then smaller neighbours to the
    smallest node near them, until every component is a star around its
    smallest id.  A hub with very many links stays spread over tasks, because
    each step only needs the minimum of its neighbours.
    """
    stars = scratch.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        larger = scratch.save(_towards_smallest(both, keep_larger_only=True).distinct())
        smaller = scratch.save(_towards_smallest(larger, keep_larger_only=False).distinct())
        scratch.drop(stars, larger)
        stars = smaller
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
