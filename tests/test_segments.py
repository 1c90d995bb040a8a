"""Gamer segments: the figures, and how tight the segments are."""

import numpy as np

from logloom.operators import kpis
from logloom.operators.segments import FIGURES, gamer_segments
from logloom.plans import reports


def cost(points, labels):
    return sum(((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum() for label in np.unique(labels))


def lowest_cost(points, k, starts=300):
    """The lowest cost that many random starts of plain k-means find."""
    random, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[labels == n].mean(axis=0) if (labels == n).any() else centres[n] for n in range(k)])
        best = min(best, cost(points, labels))
    return best


def test_segments_are_tight_and_numbered_by_minutes(spark, sf001):
    rows = reports.gamer_segments(spark, sf001).collect()
    figures = np.array([[r[name] for name in FIGURES] for r in rows], float)
    logs = np.log1p(figures)
    points, segments = (logs - logs.mean(axis=0)) / logs.std(axis=0), np.array([r.segment for r in rows])
    assert set(segments) == {1, 2, 3, 4}
    assert cost(points, segments) <= 1.1 * lowest_cost(points, 4)
    means = [figures[segments == n, 2].mean() for n in (1, 2, 3, 4)]
    assert means == sorted(means, reverse=True)

    enriched = spark.read.parquet(f"{sf001}/enriched_logs.parquet")
    days = {r.gamer_name: r.active_days for r in kpis.kpi_engagement(enriched).collect()}
    minutes = {r.gamer_name: r.total_minutes for r in kpis.kpi_time_spent(enriched).collect()}
    assert {r.gamer_name: (r.active_days, r.total_minutes) for r in rows} == {name: (n, minutes.get(name, 0)) for name, n in days.items()}


def test_few_different_gamers(spark):
    schema = "gamer_name string, game_event_name string, game_event_utc timestamp_ntz, game_event_ltz timestamp_ntz"
    events = spark.sql(
        "select name, 'login', timestamp_ntz '2025-01-05 10:00:00', timestamp_ntz '2025-01-05 10:00:00' from values ('a'), ('b'), (null) as t(name)"
    ).toDF(*[part.split()[0] for part in schema.split(", ")])
    assert gamer_segments(events.limit(0)).count() == 0
    assert {(r.gamer_name, r.days_since_last, r.segment) for r in gamer_segments(events).collect()} == {("a", 0, 1), ("b", 0, 1)}
    more = events.union(spark.sql("select 'c', 'login', timestamp_ntz '2025-01-01 10:00:00', timestamp_ntz '2025-01-01 10:00:00'"))
    found = {r.gamer_name: r.segment for r in gamer_segments(more).collect()}
    assert found["a"] == found["b"] != found["c"] and set(found.values()) == {1, 2}
