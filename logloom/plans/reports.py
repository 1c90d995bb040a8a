"""Reports over the enriched table: sessions, KPIs, filters and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import accounts, filters, kpis, quality, segments, sessions
from logloom.sources.tables import read_table

# DuckDB statements used by the tests as independent specifications.
SESSION_LENGTHS_SQL = """
SELECT gamer_name, game_event_ltz AS login,
  LEAD(game_event_ltz) OVER w AS logout,
  COALESCE(date_diff('minute', game_event_ltz, LEAD(game_event_ltz) OVER w), 0)::BIGINT AS game_session_length
FROM enriched_logs
WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_ltz, game_event_utc, game_event_name)
"""

NEXT_EVENT_SQL = """
SELECT gamer_name, game_event_utc, game_event_name,
  LEAD(game_event_utc) OVER w AS next_event_utc, LEAD(game_event_name) OVER w AS next_event_name
FROM enriched_logs
WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc ASC NULLS FIRST, game_event_name ASC NULLS FIRST)
"""

KPI_ENGAGEMENT_SQL = """
SELECT gamer_name, COUNT(*)::BIGINT AS events,
  COUNT(*) FILTER (WHERE game_event_name = 'login')::BIGINT AS logins,
  COUNT(DISTINCT CAST(game_event_ltz AS DATE))::BIGINT AS active_days,
  MIN(game_event_utc) AS first_event_utc, MAX(game_event_utc) AS last_event_utc
FROM enriched_logs WHERE gamer_name IS NOT NULL GROUP BY gamer_name
"""

_LOGIN_SESSIONS_SQL = """
WITH o AS (
  SELECT gamer_name, country, game_event_name, game_event_utc,
    LEAD(game_event_utc) OVER (PARTITION BY gamer_name ORDER BY game_event_utc ASC NULLS FIRST,
                                game_event_name ASC NULLS FIRST, country ASC NULLS FIRST) AS nxt,
    ROW_NUMBER() OVER (PARTITION BY gamer_name ORDER BY game_event_utc ASC NULLS FIRST,
                       game_event_name ASC NULLS FIRST, country ASC NULLS FIRST) AS rn,
    COUNT(*) OVER (PARTITION BY gamer_name) AS n
  FROM enriched_logs WHERE gamer_name IS NOT NULL
), s AS (
  SELECT gamer_name, country, date_diff('minute', game_event_utc, nxt) AS minutes
  FROM o WHERE game_event_name = 'login' AND rn < n
)
"""

KPI_TIME_SPENT_SQL = _LOGIN_SESSIONS_SQL + """
SELECT gamer_name, COUNT(*)::BIGINT AS sessions, SUM(minutes)::BIGINT AS total_minutes,
  SUM(minutes)::DOUBLE / COUNT(*) AS avg_minutes, MAX(minutes)::BIGINT AS max_minutes
FROM s GROUP BY gamer_name
"""

KPI_TIME_SPENT_BY_COUNTRY_SQL = _LOGIN_SESSIONS_SQL + """
SELECT country, COUNT(*)::BIGINT AS sessions, COUNT(DISTINCT gamer_name)::BIGINT AS gamers,
  SUM(minutes)::BIGINT AS total_minutes, SUM(minutes)::DOUBLE / COUNT(*) AS avg_minutes,
  MAX(minutes)::BIGINT AS max_minutes
FROM s GROUP BY country
"""

KPI_GEOGRAPHY_SQL = """
SELECT country, region, city, COUNT(*)::BIGINT AS events, COUNT(DISTINCT gamer_name)::BIGINT AS gamers,
  COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM enriched_logs) AS share_of_events
FROM enriched_logs GROUP BY country, region, city
"""

_TOD_CASE = """CASE WHEN h <= 2 THEN 'Late at night' WHEN h <= 5 THEN 'Toward morning'
  WHEN h <= 8 THEN 'Early morning' WHEN h <= 10 THEN 'Mid-morning' WHEN h <= 12 THEN 'Late morning'
  WHEN h <= 14 THEN 'Early afternoon' WHEN h <= 16 THEN 'Mid-afternoon' WHEN h <= 18 THEN 'Late afternoon'
  WHEN h <= 20 THEN 'Early evening' ELSE 'Late evening' END"""

KPI_PEAK_USAGE_SQL = f"""
SELECT dow_name, h::INT AS hour, {_TOD_CASE} AS tod_name, events, gamers FROM (
  SELECT strftime(game_event_ltz, '%a') AS dow_name, hour(game_event_ltz) AS h,
    COUNT(*)::BIGINT AS events, COUNT(DISTINCT gamer_name)::BIGINT AS gamers
  FROM enriched_logs WHERE game_event_ltz IS NOT NULL GROUP BY 1, 2)
"""

KPI_PEAK_USAGE_UTC_SQL = """
SELECT strftime(game_event_utc, '%a') AS dow_name, hour(game_event_utc)::INT AS hour,
  COUNT(*)::BIGINT AS events, COUNT(DISTINCT gamer_name)::BIGINT AS gamers
FROM enriched_logs WHERE game_event_utc IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_GAMERS_SQL = """
SELECT CAST(game_event_utc AS DATE) AS event_date, COUNT(DISTINCT gamer_name)::BIGINT AS gamers,
  COUNT(*)::BIGINT AS events, COUNT(*) FILTER (WHERE game_event_name = 'login')::BIGINT AS logins
FROM enriched_logs WHERE game_event_utc IS NOT NULL GROUP BY 1
"""

GAMER_NAME_LIKE_SQL = "SELECT * FROM enriched_logs WHERE gamer_name LIKE '%nova'"
GAMER_NAME_ILIKE_SQL = "SELECT * FROM enriched_logs WHERE lower(gamer_name) LIKE '%nova%'"
SATURDAY_EVENING_COUNT_SQL = """
SELECT COUNT(*)::BIGINT AS event_count FROM enriched_logs
WHERE dow_name = 'Sat' AND tod_name = 'Early evening' AND gamer_name LIKE '%nova'
"""

DUPLICATE_EVENT_KEYS_SQL = """
SELECT gamer_name, game_event_name, game_event_utc, COUNT(*)::BIGINT AS rows,
  COUNT(DISTINCT (ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
                  gamer_ltz_name, game_event_ltz, dow_name, tod_name))::BIGINT AS versions
FROM enriched_logs
WHERE gamer_name IS NOT NULL AND game_event_name IS NOT NULL AND game_event_utc IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


ROAMING_GAMERS_SQL = """
SELECT gamer_name, COUNT(*)::BIGINT AS countries, list_sort(list(country)) AS country_list,
  SUM(n)::BIGINT AS events, MAX(n)::BIGINT AS events_in_main_country
FROM (SELECT gamer_name, country, COUNT(*) AS n FROM enriched_logs
      WHERE gamer_name IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
GROUP BY gamer_name HAVING COUNT(*) > 1
"""


KPI_TIME_SPENT_BY_REGION_SQL = (
    _LOGIN_SESSIONS_SQL.replace("SELECT gamer_name, country, game_event_name", "SELECT gamer_name, country, region, game_event_name")
    .replace("country ASC NULLS FIRST)", "country ASC NULLS FIRST, region ASC NULLS FIRST)")
    .replace("SELECT gamer_name, country, date_diff", "SELECT gamer_name, country, region, date_diff")
    + """
SELECT country, region, COUNT(*)::BIGINT AS sessions, COUNT(DISTINCT gamer_name)::BIGINT AS gamers,
  SUM(minutes)::BIGINT AS total_minutes, SUM(minutes)::DOUBLE / COUNT(*) AS avg_minutes,
  MAX(minutes)::BIGINT AS max_minutes
FROM s GROUP BY country, region
"""
)


CONCURRENT_SESSIONS_SQL = _LOGIN_SESSIONS_SQL.replace(
    "SELECT gamer_name, country, date_diff('minute', game_event_utc, nxt) AS minutes",
    "SELECT gamer_name, country, date_trunc('hour', game_event_utc) AS h0, date_trunc('hour', nxt) AS h1",
) + """
, hours AS (
  SELECT unnest(generate_series((SELECT min(h0) FROM s), (SELECT max(h1) FROM s), INTERVAL 1 HOUR)) AS hour_start
)
SELECT hour_start, (SELECT COUNT(*) FROM s WHERE s.h0 <= hours.hour_start AND hours.hour_start <= s.h1)::BIGINT
  AS open_sessions
FROM hours
"""


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_logs")


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the gamer's next event in local-time order and the gap in minutes."""
    return sessions.session_lengths(_enriched(spark, data_dir))


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All session rows ranked from longest to shortest."""
    return sessions.longest_sessions(_enriched(spark, data_dir))


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the gamer's following event in UTC order."""
    return sessions.next_event(_enriched(spark, data_dir))


def kpi_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_engagement(_enriched(spark, data_dir))


def kpi_time_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_time_spent(_enriched(spark, data_dir))


def kpi_time_spent_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_time_spent_by(_enriched(spark, data_dir), ["country"])


def kpi_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_geography(_enriched(spark, data_dir))


def kpi_peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_peak_usage(_enriched(spark, data_dir), "local")


def kpi_peak_usage_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_peak_usage(_enriched(spark, data_dir), "utc")


def daily_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_active_gamers(_enriched(spark, data_dir))


def approx_distinct_gamers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_distinct_gamers_by_country(_enriched(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_session_quantiles(_enriched(spark, data_dir))


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hourly_load_forecast(_enriched(spark, data_dir))


def gamer_name_like(spark: SparkSession, data_dir: str, suffix: str = "nova") -> DataFrame:
    """Events of gamers whose name ends with ``suffix`` (case-sensitive)."""
    return filters.name_ends_with(_enriched(spark, data_dir), suffix)


def gamer_name_ilike(spark: SparkSession, data_dir: str, text: str = "nova") -> DataFrame:
    """Events of gamers whose name contains ``text``, ignoring case."""
    return filters.name_contains_ignoring_case(_enriched(spark, data_dir), text)


def gamer_weekday_events(
    spark: SparkSession,
    data_dir: str,
    gamer: str = "skyvault_rho",
    weekday: str = "Sat",
    label: str = "Early evening",
) -> DataFrame:
    """Events of one gamer on one stored weekday and time-of-day label."""
    return filters.equal_to(_enriched(spark, data_dir), {"gamer_name": gamer, "dow_name": weekday, "tod_name": label})


def saturday_evening_count(spark: SparkSession, data_dir: str, suffix: str = "nova") -> DataFrame:
    """Saturday early-evening events of gamers whose name ends with ``suffix``."""
    return filters.saturday_evening_count(_enriched(spark, data_dir), suffix)


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys carried by several rows, with their number of distinct versions."""
    return quality.duplicate_event_keys(_enriched(spark, data_dir))


def roaming_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamers located in more than one country, with their countries and event counts."""
    return kpis.roaming_gamers(_enriched(spark, data_dir))


def kpi_time_spent_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent grouped by the country and region where each session started."""
    return kpis.kpi_time_spent_by(_enriched(spark, data_dir), ["country", "region"])


def kpi_time_spent_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent grouped by the local time-of-day label of each session's login."""
    return kpis.kpi_time_spent_by_label(_enriched(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login-started sessions open in each UTC hour, for capacity planning."""
    return kpis.concurrent_sessions(_enriched(spark, data_dir))


RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT gamer_name, date_trunc('month', game_event_utc)::DATE AS month
  FROM enriched_logs WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL
), first AS (SELECT gamer_name, MIN(month) AS cohort_month FROM active GROUP BY gamer_name),
size AS (SELECT cohort_month, COUNT(*)::BIGINT AS cohort_size FROM first GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, cohort_size,
  COUNT(*)::BIGINT AS active_gamers, COUNT(*)::DOUBLE / cohort_size AS retention
FROM active JOIN first USING (gamer_name) JOIN size USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of gamers by the month in which they first played."""
    return kpis.retention_cohorts(_enriched(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of gamers connected by shared addresses."""
    return accounts.linked_accounts(_enriched(spark, data_dir))


def gamer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four behaviour segments of gamers, for customer analysis."""
    return segments.gamer_segments(_enriched(spark, data_dir)).select("gamer_name", *segments.FIGURES, "segment")
