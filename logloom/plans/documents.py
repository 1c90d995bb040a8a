"""Queries over staged log lines: typed views, document filters, stage
listings, quarantine and per-layer counts.

``log_documents`` holds the staged files line by line (``file_name``,
``file_row``, ``file_modified``, ``raw_log``); it plays the stage here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.documents import field_text, is_json_object, parse_document
from logloom.functions.once import with_columns_once
from logloom.operators import filters, merge, quality
from logloom.operators.enrich import enrich_logs
from logloom.operators.tracing import trace_lines
from logloom.plans.enrichment import UNLOCATED_EVENTS_SQL, duckdb_ip_int
from logloom.sources import stage
from logloom.sources.tables import read_table, work_dir

_DUCK_OBJECT = "(json_valid(raw_log) AND json_type(raw_log) = 'OBJECT')"
_DUCK_TIME_PATTERN = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?|T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z)'"
)


def _duck_field(key: str) -> str:
    return f"json_extract_string(raw_log, '$.{key}')"


def _duck_time() -> str:
    t = _duck_field("datetime_iso8601")
    return f"(CASE WHEN regexp_full_match({t}, {_DUCK_TIME_PATTERN}) THEN TRY_CAST(replace(rtrim({t}, 'Z'), 'T', ' ') AS TIMESTAMP) END)"


# DuckDB statements, used by the tests as independent specifications.
TYPED_FIELDS_SQL = f"""
SELECT file_name, file_row, {_duck_field('agent')} AS agent, {_duck_field('user_event')} AS user_event,
  {_duck_time()} AS datetime_iso8601, {_duck_field('user_login')} AS user_login,
  {_duck_field('ip_address')} AS ip_address
FROM (SELECT * FROM log_documents WHERE CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' ELSE false END)
"""

EVENTS_MISSING_AGENT_SQL = f"""
SELECT file_name, file_row, user_event, datetime_iso8601, user_login, ip_address
FROM ({TYPED_FIELDS_SQL}) WHERE agent IS NULL
"""

EVENTS_WITH_IP_SQL = f"""
SELECT file_name, file_row, ip_address FROM ({TYPED_FIELDS_SQL}) WHERE ip_address IS NOT NULL
"""

QUARANTINE_BAD_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT file_name, file_row, raw_log,
    CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' ELSE false END AS is_obj FROM log_documents
), t AS (
  SELECT *, CASE WHEN is_obj THEN {_duck_time()} END AS ts,
    CASE WHEN is_obj THEN {_duck_field('user_login')} END AS login,
    CASE WHEN is_obj THEN {_duck_field('user_event')} END AS ev,
    CASE WHEN is_obj THEN {_duck_field('ip_address')} END AS ip
  FROM d
)
SELECT file_name, file_row,
  CASE WHEN NOT is_obj THEN 'malformed_json' WHEN ts IS NULL THEN 'bad_timestamp'
       WHEN login IS NULL THEN 'missing_user_login' WHEN ev IS NULL THEN 'missing_user_event'
       WHEN ip IS NOT NULL AND {duckdb_ip_int('ip')} IS NULL THEN 'bad_ip' END AS reason, raw_log
FROM t
WHERE NOT is_obj OR ts IS NULL OR login IS NULL OR ev IS NULL OR (ip IS NOT NULL AND {duckdb_ip_int('ip')} IS NULL)
"""

STAGE_LIST_SQL = """
SELECT file_name, split_part(file_name, '/', 1) AS feed, COUNT(*)::BIGINT AS line_count,
  MAX(file_modified) AS last_modified
FROM log_documents GROUP BY file_name
"""

INGEST_STATUS_SQL = """
WITH f AS (
  SELECT file_name, COUNT(*)::BIGINT AS line_count FROM log_documents
  WHERE starts_with(file_name, 'pipeline/') GROUP BY file_name
), l AS (
  SELECT log_file_name, COUNT(*)::BIGINT AS n, MAX(load_ltz) AS last_load FROM log_landing GROUP BY 1
)
SELECT f.file_name, f.line_count, COALESCE(l.n, 0)::BIGINT AS loaded_rows,
  CASE WHEN COALESCE(l.n, 0) > 0 THEN 'loaded' ELSE 'pending' END AS status, l.last_load
FROM f LEFT JOIN l ON f.file_name = l.log_file_name
"""

TRACE_LOG_LINES_SQL = f"""
WITH s AS (
  SELECT DISTINCT file_name, file_row,
    CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' ELSE false END AS is_obj
  FROM log_documents WHERE starts_with(file_name, 'pipeline/')
), l AS (SELECT DISTINCT * FROM log_landing),
u AS (SELECT DISTINCT log_file_name, log_file_row_id, reason FROM ({UNLOCATED_EVENTS_SQL}))
SELECT COALESCE(s.file_name, l.log_file_name) AS file_name, COALESCE(s.file_row, l.log_file_row_id) AS file_row,
  s.file_name IS NOT NULL AS staged, l.load_ltz,
  CASE WHEN NOT s.is_obj THEN 'malformed'
       WHEN l.log_file_name IS NULL AND s.file_name NOT IN (SELECT log_file_name FROM log_landing) THEN 'pending'
       WHEN l.log_file_name IS NULL THEN 'lost'
       WHEN u.reason IS NOT NULL THEN u.reason
       WHEN NOT EXISTS (
         SELECT 1 FROM enriched_logs e WHERE e.gamer_name IS NOT DISTINCT FROM l.user_login
           AND e.game_event_utc IS NOT DISTINCT FROM l.datetime_iso8601 AND e.game_event_name IS NOT DISTINCT FROM l.user_event
       ) THEN 'not_merged' ELSE 'enriched' END AS outcome
FROM s FULL JOIN l ON s.file_name = l.log_file_name AND s.file_row = l.log_file_row_id
LEFT JOIN u ON l.log_file_name = u.log_file_name AND l.log_file_row_id = u.log_file_row_id
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_documents")


def typed_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of both feed versions next to the parsed document."""
    return stage.typed_logs(_lines(spark, data_dir))


def events_missing_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events without an agent (later feed, or first-feed lines lacking it)."""
    typed = stage.typed_logs(_lines(spark, data_dir))
    return typed.where(F.col("agent").isNull()).select(
        "file_name", "file_row", "user_event", "datetime_iso8601", "user_login", "ip_address"
    )


def events_with_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents carrying a non-null top-level ``ip_address``, read from the document."""
    # A key can also be written with escapes, so lines with a backslash are parsed too.
    lines = _lines(spark, data_dir).where(F.col("raw_log").contains("ip_address") | F.col("raw_log").contains("\\"))
    parsed = with_columns_once(lines, {"_doc": parse_document("raw_log")})
    ip = field_text("_doc", "ip_address")
    return parsed.where(is_json_object("_doc") & ip.isNotNull()).select("file_name", "file_row", ip.alias("ip_address"))


def document_text_like(spark: SparkSession, data_dir: str, text: str = "skyvault_rho") -> DataFrame:
    """Documents with a top-level string value containing ``text``."""
    return filters.documents_containing(_lines(spark, data_dir), text).select("file_name", "file_row", "raw_log")


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged file: feed, line count and modification time."""
    return stage.stage_list(_lines(spark, data_dir))


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of each feed's documents, to spot a changed feed before loading it."""
    return stage.key_profile(_lines(spark, data_dir))


def stage_scan_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line with its file, line number and parsed document (NULL if invalid)."""
    return stage.scan_documents(_lines(spark, data_dir))


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that cannot be loaded cleanly, with the first reason, to a quarantine table; return it."""
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    quality.quarantine_lines(_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged pipeline file: loaded or pending, line and loaded row counts."""
    files = stage.in_feeds(_lines(spark, data_dir), ["pipeline"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    loaded = read_table(spark, data_dir, "log_landing").groupBy("log_file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.max("load_ltz").alias("last_load")
    )
    j = files.join(loaded, files["file_name"] == loaded["log_file_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select(
        "file_name",
        "line_count",
        n.alias("loaded_rows"),
        F.when(n > 0, "loaded").otherwise("pending").alias("status"),
        "last_load",
    )


def trace_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pipeline line with how far it got, from its file to the enriched table, and what stopped it."""
    tables = [read_table(spark, data_dir, name) for name in ("log_landing", "ip_ranges", "enriched_logs")]
    return trace_lines(stage.in_feeds(_lines(spark, data_dir), ["pipeline"]), *tables)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each layer, staged to enriched, to expose silent row loss."""
    lines = _lines(spark, data_dir)
    landing = read_table(spark, data_dir, "log_landing")
    ranges = read_table(spark, data_dir, "ip_ranges")
    enriched = read_table(spark, data_dir, "enriched_logs")
    located = enrich_logs(landing, ranges)
    to_insert = merge.unmatched_rows(located, enriched, broadcast_keys=0)

    def count(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")

    raw = with_columns_once(lines, {"_doc": parse_document("raw_log")}).where(is_json_object("_doc"))
    parts = [
        count(lines, "staged"),
        count(raw, "raw"),
        count(stage.typed_logs(lines), "typed"),
        count(landing, "landing"),
        count(located, "located"),
        count(enriched.select(F.lit(1).alias("x")).unionAll(to_insert.select(F.lit(1).alias("x"))), "enriched"),
    ]
    return reduce(DataFrame.unionByName, parts)
