"""Behaviour segments of gamers: how recently, how often and how long they play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.kpis import kpi_engagement, kpi_time_spent
from logloom.sources.scratch import Scratch

FIGURES = ["days_since_last", "active_days", "total_minutes"]
# k-means may stop in a poor division; the best of this many starts is kept.
STARTS = 12


def behaviour(enriched: DataFrame) -> DataFrame:
    """Per gamer: days since the last event, active local days and minutes in sessions.

    Days count up to the latest UTC date of any event.  A gamer none of whose
    events has a time counts as seen on that date.
    """
    latest = enriched.agg(F.to_date(F.max("game_event_utc")).alias("latest"))  # one row
    engaged = kpi_engagement(enriched).join(F.broadcast(latest)).join(kpi_time_spent(enriched).select("gamer_name", "total_minutes"), "gamer_name", "left")
    days = F.coalesce(F.date_diff("latest", F.to_date("last_event_utc")), F.lit(0)).cast("long")
    return engaged.select("gamer_name", days.alias("days_since_last"), "active_days", F.coalesce("total_minutes", F.lit(0)).cast("long").alias("total_minutes"))


def _scaled(points: DataFrame) -> list[Column]:
    """ln(1 + x) of each figure, with mean 0 and standard deviation 1 over all gamers."""
    # Clocks set back can make a total negative; it counts as 0 here.
    logs = {name: F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) for name in FIGURES}
    gamers = F.sum("gamers")
    means = {name: F.sum(F.col("gamers") * log) / gamers for name, log in logs.items()}
    mean = points.agg(*[value.alias(name) for name, value in means.items()]).first()
    spread = {name: F.sqrt(F.sum(F.col("gamers") * (log - F.lit(mean[name])) ** 2) / gamers) for name, log in logs.items()}
    spread = points.agg(*[value.alias(name) for name, value in spread.items()]).first()
    return [(F.lit(0.0) if (spread[name] or 0) < 1e-12 else (log - mean[name]) / spread[name]).alias(f"scaled_{name}") for name, log in logs.items()]


def gamer_segments(enriched: DataFrame, segments: int = 4, starts: int = STARTS) -> DataFrame:
    """Each gamer's three figures and ``segment``, from 1 for those who play longest on average.

    Segments come from k-means over the scaled logarithms of the figures.
    Gamers with equal figures are one weighted point, so they always share a
    segment, and the work depends on how many different figures there are.
    Fewer different points than ``segments`` give fewer segments.
    """
    scratch = Scratch(enriched.sparkSession, "segments")
    gamers = scratch.save(behaviour(enriched))
    points = scratch.save(gamers.groupBy(*FIGURES).agg(F.count("*").cast("double").alias("gamers")))
    different = points.limit(segments).count()
    if different < 2:
        return gamers.withColumn("segment", F.lit(1))
    scaled = points.select("*", *_scaled(points))
    features = VectorAssembler(inputCols=[f"scaled_{name}" for name in FIGURES], outputCol="features").transform(scaled)
    features = scratch.save(features.select(*FIGURES, "gamers", "features"))
    clusters = KMeans(k=different, weightCol="gamers", maxIter=60, tol=1e-4, initSteps=3, predictionCol="cluster")
    fits = [clusters.setSeed(seed).fit(features) for seed in range(1, starts + 1)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = scratch.save(best.transform(features).select(*FIGURES, "gamers", "cluster"))
    # At most ``segments`` rows.
    means = placed.groupBy("cluster").agg((F.sum(F.col("total_minutes") * F.col("gamers")) / F.sum("gamers")).alias("mean"))
    numbers = means.select("cluster", F.row_number().over(Window.orderBy(F.desc("mean"), "cluster")).alias("segment"))
    return gamers.join(placed.join(F.broadcast(numbers), "cluster").select(*FIGURES, "segment"), FIGURES)
