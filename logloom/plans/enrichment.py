"""Geolocation and enrichment of landing events, and checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import quality
from logloom.operators.enrich import RANGE_COLUMNS, enrich_logs as _enrich, locate
from logloom.operators.locations import infer_locations
from logloom.sources import stage
from logloom.sources.tables import read_table


def duckdb_ip_int(col: str) -> str:
    """DuckDB expression for the integer value of a valid IPv4 text, else NULL."""
    parts = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join([f"regexp_full_match({col}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')"] + [f"{p} <= 255" for p in parts])
    value = f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"
    return f"(CASE WHEN {valid} THEN {value} END)"


# DuckDB statements, used by the tests as independent specifications over
# views named like the tables.
ENRICH_LOGS_SQL = f"""
WITH v AS (
  SELECT *, {duckdb_ip_int('ip_address')} AS ip_int FROM log_landing
  WHERE datetime_iso8601 IS NOT NULL
), j AS (
  SELECT v.ip_address, v.user_login AS gamer_name, v.user_event AS game_event_name,
         v.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country, r.timezone AS gamer_ltz_name,
         timezone(r.timezone, timezone('UTC', v.datetime_iso8601)) AS game_event_ltz
  FROM v JOIN ip_ranges r ON v.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  WHERE r.timezone IS NOT NULL
)
SELECT *, strftime(game_event_ltz, '%a') AS dow_name,
  CASE WHEN hour(game_event_ltz) <= 2 THEN 'Late at night'
       WHEN hour(game_event_ltz) <= 5 THEN 'Toward morning'
       WHEN hour(game_event_ltz) <= 8 THEN 'Early morning'
       WHEN hour(game_event_ltz) <= 10 THEN 'Mid-morning'
       WHEN hour(game_event_ltz) <= 12 THEN 'Late morning'
       WHEN hour(game_event_ltz) <= 14 THEN 'Early afternoon'
       WHEN hour(game_event_ltz) <= 16 THEN 'Mid-afternoon'
       WHEN hour(game_event_ltz) <= 18 THEN 'Late afternoon'
       WHEN hour(game_event_ltz) <= 20 THEN 'Early evening'
       ELSE 'Late evening' END AS tod_name
FROM j
"""

ENRICH_LOGS_UTC_SQL = ENRICH_LOGS_SQL.replace("strftime(game_event_ltz", "strftime(game_event_utc").replace(
    "hour(game_event_ltz)", "hour(game_event_utc)"
)

LOCATE_EVENTS_SQL = f"""
SELECT l.log_file_name, l.log_file_row_id, l.ip_address, l.ip_int, r.start_ip_int, r.city, r.region,
  r.country, r.timezone
FROM (SELECT *, {duckdb_ip_int('ip_address')} AS ip_int FROM log_landing) l
JOIN ip_ranges r ON l.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
"""

PARSE_IPS_SQL = f"""
SELECT ip_address, {duckdb_ip_int('ip_address')} IS NOT NULL AS valid, {duckdb_ip_int('ip_address')} AS ip_int,
  {duckdb_ip_int('ip_address')} - {duckdb_ip_int('ip_address')} % 65536 AS join_key, COUNT(*)::BIGINT AS rows
FROM log_landing WHERE ip_address IS NOT NULL GROUP BY ip_address
"""

UNLOCATED_EVENTS_SQL = f"""
WITH l AS (SELECT *, {duckdb_ip_int('ip_address')} AS ip_int FROM log_landing),
m AS (
  SELECT l.log_file_name, l.log_file_row_id, bool_or(r.timezone IS NOT NULL) AS has_zone
  FROM l JOIN ip_ranges r ON l.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT l.log_file_name, l.log_file_row_id, l.ip_address,
    CASE WHEN l.datetime_iso8601 IS NULL THEN 'no_time' WHEN l.ip_address IS NULL THEN 'no_ip'
         WHEN l.ip_int IS NULL THEN 'bad_ip' WHEN m.has_zone IS NULL THEN 'no_range'
         WHEN NOT m.has_zone THEN 'no_timezone' END AS reason
  FROM l LEFT JOIN m USING (log_file_name, log_file_row_id)
) WHERE reason IS NOT NULL
"""


ARRIVAL_LAG_SQL = """
SELECT CAST(load_ltz AT TIME ZONE 'UTC' AS DATE) AS load_date, COUNT(*)::BIGINT AS rows,
  COUNT(datetime_iso8601)::BIGINT AS timed_rows,
  COUNT(*) FILTER (WHERE floor((epoch(load_ltz) - epoch(datetime_iso8601)) / 86400) > 1)::BIGINT AS late_rows,
  MAX(floor((epoch(load_ltz) - epoch(datetime_iso8601)) / 86400))::BIGINT AS max_lag_days
FROM log_landing GROUP BY 1
"""


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven enriched columns for every locatable landing event (local clock)."""
    return _enrich(read_table(spark, data_dir, "log_landing"), read_table(spark, data_dir, "ip_ranges"))


def enrich_logs_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier enrichment: weekday and label from UTC time."""
    return _enrich(read_table(spark, data_dir, "log_landing"), read_table(spark, data_dir, "ip_ranges"), clock="utc")


def locate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing event with a valid address and the range holding it (ends inclusive)."""
    landing = read_table(spark, data_dir, "log_landing").select("log_file_name", "log_file_row_id", "ip_address")
    located = locate(landing, read_table(spark, data_dir, "ip_ranges").select(*RANGE_COLUMNS))
    return located.select(
        "log_file_name",
        "log_file_row_id",
        "ip_address",
        F.col("_ip_int").alias("ip_int"),
        "start_ip_int",
        "city",
        "region",
        "country",
        "timezone",
    )


def parse_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, integer value and /16 key of every distinct landing address text."""
    return quality.parse_ips(read_table(spark, data_dir, "log_landing"))


def ip_lookup(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    """The range holding one address; by default the first address of the lowest range."""
    ranges = read_table(spark, data_dir, "ip_ranges")
    if address is None:
        address = ranges.where(F.col("start_ip_int") <= F.col("end_ip_int")).agg(F.min_by("start_ip", "start_ip_int")).first()[0]
    return quality.lookup_ip(ranges, address)


def unlocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing events that enrichment drops, with the first reason that applies."""
    return quality.unlocated_events(read_table(spark, data_dir, "log_landing"), read_table(spark, data_dir, "ip_ranges"))


def validate_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the range table that would silently distort the join."""
    return quality.validate_ip_ranges(spark, read_table(spark, data_dir, "ip_ranges"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, how many landing rows arrived more than a day after their event."""
    return quality.arrival_lag(read_table(spark, data_dir, "log_landing"))


def infer_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places for staged events without an address, from the same gamer's nearest located event."""
    typed = stage.typed_logs(read_table(spark, data_dir, "log_documents")).where("ip_address is null")
    events = typed.select(
        "file_name",
        "file_row",
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
    )
    return infer_locations(events, read_table(spark, data_dir, "enriched_logs"))
