"""Jobs that build or change the enriched table, and merge previews.

Changes are expressed as DataFrame functions of the current table and rewrite
only the partitions they touch (see ``sources.tables``).  Each job works
on a copy of the given enriched table in a fresh folder and returns the
result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import kpis, merge, quality
from logloom.operators.enrich import enrich_logs
from logloom.sources.loading import new_load_id
from logloom.sources.rewrite import finish_rewrites, replace_enriched, rewrite_touched
from logloom.sources.tables import (
    ENRICHED_COLUMNS,
    EVENT_KEY,
    LANDING_EVENT_KEY,
    LOAD_COLUMN,
    PARTITION_COLUMN,
    copy_enriched,
    read_enriched,
    read_stored,
    read_table,
    work_dir,
    write_enriched,
)

from logloom.plans.enrichment import ENRICH_LOGS_SQL

UPDATE_MARKER = "updated: key seen in landing"
DELETE_GAMER = "skyvault_rho"
DELETE_DATE = "2025-06-15"

_COLS = ", ".join(ENRICHED_COLUMNS)
_KEY_MATCH = (
    "e.gamer_name = s.gamer_name AND e.game_event_utc = s.game_event_utc "
    "AND e.game_event_name = s.game_event_name"
)
_LANDING_MATCH = (
    "l.user_login = e.gamer_name AND l.datetime_iso8601 = e.game_event_utc AND l.user_event = e.game_event_name"
)

# DuckDB statements, used by the tests as independent specifications.
UNMATCHED_EVENTS_SQL = f"""
WITH s AS ({ENRICH_LOGS_SQL})
SELECT {_COLS} FROM s WHERE NOT EXISTS (SELECT 1 FROM enriched_logs e WHERE {_KEY_MATCH})
"""

MERGE_NEW_EVENTS_SQL = f"SELECT {_COLS} FROM enriched_logs UNION ALL ({UNMATCHED_EVENTS_SQL})"

APPEND_ENRICHED_SQL = f"SELECT {_COLS} FROM enriched_logs UNION ALL (SELECT {_COLS} FROM ({ENRICH_LOGS_SQL}))"

BUILD_ENRICHED_TABLE_SQL = f"SELECT {_COLS} FROM ({ENRICH_LOGS_SQL})"

MERGE_NEW_EVENTS_DEDUP_SQL = f"""
WITH s AS ({ENRICH_LOGS_SQL})
SELECT gamer_name, game_event_name, game_event_utc, COUNT(*)::BIGINT AS rows
FROM enriched_logs GROUP BY 1, 2, 3
UNION ALL
SELECT DISTINCT gamer_name, game_event_name, game_event_utc, 1::BIGINT AS rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM enriched_logs e WHERE e.gamer_name IS NOT DISTINCT FROM s.gamer_name
  AND e.game_event_utc IS NOT DISTINCT FROM s.game_event_utc
  AND e.game_event_name IS NOT DISTINCT FROM s.game_event_name)
"""

MATCHED_EVENTS_SQL = f"""
SELECT {_COLS} FROM enriched_logs e WHERE EXISTS (SELECT 1 FROM log_landing l WHERE {_LANDING_MATCH})
"""

MERGE_UPDATE_MATCHED_SQL = f"""
SELECT CASE WHEN EXISTS (SELECT 1 FROM log_landing l WHERE {_LANDING_MATCH}) THEN '{UPDATE_MARKER}'
  ELSE ip_address END AS ip_address, {_COLS.replace("ip_address, ", "", 1)}
FROM enriched_logs e
"""

TABLE_SNAPSHOT_SQL = f"SELECT {_COLS} FROM enriched_logs"

DELETE_EVENTS_SQL = f"""
SELECT {_COLS} FROM enriched_logs
WHERE NOT COALESCE(gamer_name = '{DELETE_GAMER}' OR CAST(game_event_utc AS DATE) = DATE '{DELETE_DATE}', false)
"""

DEDUP_ENRICHED_ROWS_SQL = f"SELECT DISTINCT {_COLS} FROM enriched_logs"

REPAIR_TIME_LABELS_SQL = f"""
WITH r AS (
  SELECT *, strftime(game_event_ltz, '%a') AS dow2, hour(game_event_ltz) AS h FROM enriched_logs
), l AS (
  SELECT *, CASE WHEN h <= 2 THEN 'Late at night' WHEN h <= 5 THEN 'Toward morning'
    WHEN h <= 8 THEN 'Early morning' WHEN h <= 10 THEN 'Mid-morning' WHEN h <= 12 THEN 'Late morning'
    WHEN h <= 14 THEN 'Early afternoon' WHEN h <= 16 THEN 'Mid-afternoon' WHEN h <= 18 THEN 'Late afternoon'
    WHEN h <= 20 THEN 'Early evening' ELSE 'Late evening' END AS tod2 FROM r
)
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name,
  game_event_ltz, dow2 AS dow_name, tod2 AS tod_name,
  (dow_name IS DISTINCT FROM dow2 OR tod_name IS DISTINCT FROM tod2) AS changed
FROM l
"""


def _target_copy(spark: SparkSession, data_dir: str, purpose: str) -> tuple[str, str]:
    work = work_dir(spark, purpose)
    target = f"{work}/enriched"
    copy_enriched(spark, read_table(spark, data_dir, "enriched_logs"), target)
    return work, target


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_logs(read_table(spark, data_dir, "log_landing"), read_table(spark, data_dir, "ip_ranges"))


def build_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the enriched table with a full enrichment of the landing table."""
    _, target = _target_copy(spark, data_dir, "build")
    replace_enriched(spark, _located(spark, data_dir), target)
    return read_enriched(spark, target)


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert enriched landing events whose key is not yet in the enriched table."""
    _, target = _target_copy(spark, data_dir, "merge")
    merge.insert_new(spark, _located(spark, data_dir), target, new_load_id())
    return read_enriched(spark, target)


def merge_new_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with null-safe keys and one row per new key; rows per key after."""
    _, target = _target_copy(spark, data_dir, "merge-dedup")
    merge.insert_new(spark, _located(spark, data_dir), target, new_load_id(), null_safe=True, one_per_key=True)
    return read_enriched(spark, target).groupBy("gamer_name", "game_event_name", "game_event_utc").agg(
        F.count(F.lit(1)).alias("rows")
    )


def append_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain append of the enriched landing events, without a key check."""
    _, target = _target_copy(spark, data_dir, "append")
    write_enriched(_located(spark, data_dir), target, "append", load_id=new_load_id())
    return read_enriched(spark, target)


def update_marker(spark: SparkSession, target: str, landing: DataFrame, marker: str) -> None:
    """Set ``ip_address`` to ``marker`` on rows whose event key occurs in ``landing``."""
    finish_rewrites(spark, target)

    def mark(rows: DataFrame) -> DataFrame:
        return merge.update_matched(rows, landing, EVENT_KEY, LANDING_EVENT_KEY, {"ip_address": F.lit(marker)})

    touched = merge.matched_rows(read_stored(spark, target), landing, EVENT_KEY, LANDING_EVENT_KEY)
    rewrite_touched(spark, target, touched, mark)


def merge_update_matched(spark: SparkSession, data_dir: str, marker: str = UPDATE_MARKER) -> DataFrame:
    """Mark the address of enriched rows whose key appears in the landing table."""
    _, target = _target_copy(spark, data_dir, "update")
    update_marker(spark, target, read_table(spark, data_dir, "log_landing"), marker)
    return read_enriched(spark, target)


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the enriched table, update the original, return the unchanged backup."""
    work, target = _target_copy(spark, data_dir, "snapshot")
    backup = f"{work}/enriched_backup"
    copy_enriched(spark, read_enriched(spark, target), backup)
    update_marker(spark, target, read_table(spark, data_dir, "log_landing"), UPDATE_MARKER)
    return read_enriched(spark, backup)


def delete_where(spark: SparkSession, target: str, gamer: str | None = None, date: str | None = None) -> None:
    """Delete rows of gamer ``gamer`` or UTC date ``date``; unknown conditions keep the row."""
    finish_rewrites(spark, target)
    conds = []
    if gamer is not None:
        conds.append(F.col("gamer_name") == F.lit(gamer))
    if date is not None:
        conds.append(F.to_date("game_event_utc") == F.lit(date).cast("date"))
    if not conds:
        return
    pred = reduce(lambda a, b: a | b, conds)
    rewrite_touched(spark, target, read_stored(spark, target).where(pred), lambda rows: merge.keep_unless(rows, pred))


def delete_events(spark: SparkSession, data_dir: str, gamer: str | None = DELETE_GAMER, date: str | None = DELETE_DATE) -> DataFrame:
    """Delete one gamer's rows and one UTC date's rows from the enriched table."""
    _, target = _target_copy(spark, data_dir, "delete")
    delete_where(spark, target, gamer, date)
    return read_enriched(spark, target)


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the merge: enriched landing events with a key not yet in the table."""
    return merge.unmatched_rows(
        _located(spark, data_dir),
        read_table(spark, data_dir, "enriched_logs"),
        broadcast_keys=0,
    )


def matched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows whose event key also occurs in the landing table."""
    return merge.matched_rows(
        read_table(spark, data_dir, "enriched_logs"),
        read_table(spark, data_dir, "log_landing"),
        EVENT_KEY,
        LANDING_EVENT_KEY,
    )


def drop_repeated_rows(spark: SparkSession, target: str) -> None:
    """Keep one of each set of equal rows in the enriched table, in the load with the smallest id."""
    finish_rewrites(spark, target)

    def first_loads(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ENRICHED_COLUMNS, PARTITION_COLUMN).agg(F.min(LOAD_COLUMN).alias(LOAD_COLUMN))

    stored = read_stored(spark, target)
    groups = stored.groupBy(*ENRICHED_COLUMNS, PARTITION_COLUMN).agg(F.count("*").alias("n"), F.collect_set(LOAD_COLUMN).alias("loads"))
    touched = groups.where("n > 1").select(PARTITION_COLUMN, F.explode("loads").alias(LOAD_COLUMN))
    rewrite_touched(spark, target, touched, first_loads)


def dedup_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the enriched table with exact duplicate rows removed."""
    _, target = _target_copy(spark, data_dir, "dedup")
    drop_repeated_rows(spark, target)
    return read_enriched(spark, target)


def repair_labels(spark: SparkSession, target: str) -> None:
    """Correct weekday and label in the enriched table where they do not follow the stored local time."""
    finish_rewrites(spark, target)

    def repaired(rows: DataFrame) -> DataFrame:
        return quality.repair_time_labels(rows, keep=[PARTITION_COLUMN, LOAD_COLUMN])

    touched = repaired(read_stored(spark, target)).where("changed")
    rewrite_touched(spark, target, touched, lambda rows: repaired(rows).drop("changed"))


def repair_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute weekday and label from local time, rewrite the table, flag changed rows."""
    work, target = _target_copy(spark, data_dir, "repair")
    result = f"{work}/repaired"
    quality.repair_time_labels(read_enriched(spark, target)).write.mode("errorifexists").parquet(result)
    repair_labels(spark, target)
    return spark.read.parquet(result)


KPI_TABLES = {
    "engagement": kpis.kpi_engagement,
    "time_spent": kpis.kpi_time_spent,
    "geography": kpis.kpi_geography,
    "peak_usage": kpis.kpi_peak_usage,
}


def write_kpi_tables(spark: SparkSession, enriched: DataFrame, folder: str) -> DataFrame:
    """Write the four dashboard tables under ``folder``, replacing old ones; return row counts."""
    counts = []
    for name, fn in KPI_TABLES.items():
        path = f"{folder.rstrip('/')}/{name}"
        fn(enriched).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("kpi"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def refresh_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the KPI tables from the enriched table and report their row counts."""
    work = work_dir(spark, "kpi")
    return write_kpi_tables(spark, read_table(spark, data_dir, "enriched_logs"), f"{work}/kpi")
