"""logloom: ingest, enrich and analyse game event logs with Spark.

The package turns staged JSON log lines into typed landing rows, geolocates
each event through an IPv4 range table, adds the gamer's local time, weekday
and time-of-day label, keeps an enriched table current with insert-only merges
(batch or Structured Streaming) and derives session and KPI reports from it.

Subpackages:

* ``functions`` - column expressions (IPv4 arithmetic, event-time parsing,
  local time and labels, JSON document fields).
* ``sources`` - reading staged files and tables, writing tables safely.
* ``operators`` - DataFrame to DataFrame building blocks (range join,
  enrichment, sessions, KPIs, merges, data-quality checks).
* ``plans`` - the runnable jobs and reports, each a function of
  ``(spark, data_dir)`` that reads the project's tables.
* ``streaming`` - change streams, standing ingest and the gated merge.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
