"""Loading jobs: raw documents, the landing table with lineage, reloads,
hand-written records and the end-to-end refresh.

Each job works in a fresh folder under the cluster's checkpoint folder,
starting from copies of the given tables, and returns the changed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import merge
from logloom.operators.enrich import enrich_logs
from logloom.sources import loading, stage
from logloom.sources.tables import copy_enriched, read_enriched, read_landing, read_table, work_dir

RAW_FEEDS = ["kickoff", "updated_feed"]

# An invented event of a test gamer, appended and removed again by insert_json_record.
TEST_RECORD = (
    '{"user_login": "test gamer", "user_event": "test event", '
    '"datetime_iso8601": "2025-06-01 12:00:00.000", "ip_address": "1.0.1.1"}'
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_documents")


def load_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line of the first two feeds into a new raw document table."""
    work = work_dir(spark, "raw")
    raw, history, bad = f"{work}/raw", f"{work}/raw_loaded_files", f"{work}/quarantine"
    lines = _lines(spark, data_dir)
    loading.load_raw(spark, lines, raw, history, bad, RAW_FEEDS)
    return loading.read_raw(spark, raw)


def _landing_copy(spark: SparkSession, data_dir: str, work: str) -> str:
    path = f"{work}/landing"
    loading.create_landing(spark, read_table(spark, data_dir, "log_landing"), path)
    return path


def load_landing_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new pipeline files into (a copy of) the landing table."""
    work = work_dir(spark, "landing")
    landing = _landing_copy(spark, data_dir, work)
    lines = _lines(spark, data_dir)
    loading.load_landing(spark, lines, landing, f"{work}/quarantine")
    return read_landing(spark, landing)


def truncate_reload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the landing table and reload every staged pipeline file."""
    work = work_dir(spark, "reload")
    landing = _landing_copy(spark, data_dir, work)
    loading.truncate_landing(spark, landing)
    loading.load_landing(spark, _lines(spark, data_dir), landing, f"{work}/quarantine")
    return read_landing(spark, landing)


def insert_json_record(spark: SparkSession, data_dir: str, record: str = TEST_RECORD, match: str = "test gamer") -> DataFrame:
    """Append one JSON text as a raw document, then delete documents containing ``match``.

    The text is parsed before anything is written, so a malformed record
    raises and leaves the table unchanged.
    """
    spark.range(1).select(F.parse_json(F.lit(record))).collect()
    work = work_dir(spark, "insert")
    raw, history, bad = f"{work}/raw", f"{work}/raw_loaded_files", f"{work}/quarantine"
    loading.load_raw(spark, _lines(spark, data_dir), raw, history, bad, RAW_FEEDS)
    one = spark.range(1).select(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("file_row"),
        F.parse_json(F.lit(record)).alias("raw_log"),
    )
    loading.append_raw(spark, one, raw)
    loading.delete_raw(spark, raw, F.to_json("raw_log").contains(match))
    return loading.read_raw(spark, raw)


def refresh(
    spark: SparkSession,
    lines: DataFrame,
    ranges: DataFrame,
    landing_path: str,
    enriched_path: str,
    quarantine_path: str,
) -> str | None:
    """Load new staged files into landing, then enrich and merge only the rows just landed.

    Returns the load id, or None when no new file was staged.
    """
    load_id = loading.load_landing(spark, lines, landing_path, quarantine_path)
    if load_id is None:
        return None
    landed = loading.read_load(spark, landing_path, load_id)
    merge.insert_new(spark, enrich_logs(landed, ranges), enriched_path, load_id)
    return load_id


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new staged files into copies of the tables, and enrich and merge what they hold."""
    work = work_dir(spark, "refresh")
    landing = _landing_copy(spark, data_dir, work)
    enriched = f"{work}/enriched"
    copy_enriched(spark, read_table(spark, data_dir, "enriched_logs"), enriched)
    lines, ranges = _lines(spark, data_dir), read_table(spark, data_dir, "ip_ranges")
    refresh(spark, lines, ranges, landing, enriched, f"{work}/quarantine")
    return read_enriched(spark, enriched)


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every typed event of the staged pipeline files and merge the new ones."""
    work = work_dir(spark, "backfill")
    enriched = f"{work}/enriched"
    copy_enriched(spark, read_table(spark, data_dir, "enriched_logs"), enriched)
    typed = stage.typed_logs(stage.in_feeds(_lines(spark, data_dir), ["pipeline"]))
    batch = enrich_logs(typed, read_table(spark, data_dir, "ip_ranges"))
    merge.insert_new(spark, batch, enriched, loading.new_load_id())
    return read_enriched(spark, enriched)
