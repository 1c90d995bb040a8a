"""Join points to inclusive integer ranges without a nested-loop join.

A plain ``point BETWEEN lo AND hi`` join has no equality key, so Spark can
only run it as a (broadcast) nested-loop join: every point is compared with
every range.  Here each range is exploded into the fixed-width buckets it
touches, points get the bucket that holds them, and the join becomes a hash
join on the bucket with the ``BETWEEN`` test as a residual condition.

Because a range is listed under every bucket it overlaps, a range that crosses
a bucket boundary still matches points in all its buckets, so the result
equals the unbucketed comparison at any width.  A point lies in exactly one
bucket, so no pair is produced twice.

By default buckets are about as wide as a range.  A point then meets few
ranges however finely they divide the numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.ip import SLASH16_WIDTH
from logloom.sources.tables import broadcast_if_small

BUCKET = "_range_bucket"

# Broadcast the exploded range table only up to this many rows; beyond it the
# planner shuffles both sides on the bucket key instead.
DEFAULT_BROADCAST_ROWS = 5_000_000


def fitting_width(ranges: DataFrame, lo: str, hi: str) -> int:
    """The power of two next above the mean size of a range, at most a /16 network."""
    mean = ranges.where(F.col(lo) <= F.col(hi)).agg(F.avg(F.col(hi).cast("double") - F.col(lo) + 1)).first()[0]
    return min(SLASH16_WIDTH, 1 << math.ceil(math.log2(max(mean, 1)))) if mean else SLASH16_WIDTH


def explode_range_buckets(ranges: DataFrame, lo: str, hi: str, width: int = SLASH16_WIDTH) -> DataFrame:
    """One row per (range, bucket it overlaps); inverted or open ranges dropped."""
    w = F.lit(width).cast("long")
    first = F.col(lo) - F.col(lo) % w
    last = F.col(hi) - F.col(hi) % w
    return ranges.where(F.col(lo) <= F.col(hi)).withColumn(BUCKET, F.explode(F.sequence(first, last, w)))


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    lo: str,
    hi: str,
    width: int | None = None,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join ``points`` to every range with ``lo <= point <= hi``.

    ``point``, ``lo`` and ``hi`` are column names; NULL points match nothing.
    ``how`` is ``inner`` (one row per pair), ``left_semi`` (points inside some
    range) or ``left_anti`` (points inside none).  The bucket column is
    dropped from the result.  Without ``width`` the buckets fit the ranges.
    """
    width = width or fitting_width(ranges, lo, hi)
    bucketed = explode_range_buckets(ranges, lo, hi, width)
    if broadcast_rows is not None:
        bucketed = broadcast_if_small(bucketed, broadcast_rows)
    p = points.withColumn(BUCKET, F.col(point) - F.col(point) % F.lit(width).cast("long"))
    cond: Column = (p[BUCKET] == bucketed[BUCKET]) & p[point].between(bucketed[lo], bucketed[hi])
    if how in ("left_semi", "left_anti"):
        return p.join(bucketed, cond, how).drop(BUCKET)
    return p.join(bucketed, cond, how).drop(p[BUCKET]).drop(bucketed[BUCKET])


def range_join_unbucketed(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str) -> DataFrame:
    """The direct theta join, kept as the specification that ``range_join`` must equal.

    It compares every point with every range; use it only on small inputs.
    """
    return points.join(ranges, F.col(point).between(F.col(lo), F.col(hi)), "inner")
