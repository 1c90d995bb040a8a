"""Jobs that correct, erase or compact what earlier loads and merges stored.

Each job works on copies of the given tables in a fresh folder and returns the
result.  ``erase`` works on tables in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.localtime import time_of_day_lookup
from logloom.operators import corrections, erasure, kpis, ranges
from logloom.operators.enrich import enrich_logs
from logloom.operators.merge import keep_unless, matched_rows, unmatched_rows
from logloom.plans.maintenance import _target_copy
from logloom.sources import loading
from logloom.sources.rewrite import delete_rows, finish_rewrites, rewrite, rewrite_changed, rewrite_touched
from logloom.sources.scratch import Scratch
from logloom.sources.tables import (
    ENRICHED_COLUMNS,
    EVENT_KEY,
    LANDING_EVENT_KEY,
    LANDING_SCHEMA,
    LOAD_COLUMN,
    PARTITION_COLUMN,
    read_enriched,
    read_landing,
    read_stored,
    read_table,
    work_dir,
)
from logloom.streaming import change_stream

FEEDS = ["kickoff", "updated_feed", "pipeline"]
# The gamer whose records the job erases unless told otherwise.
ERASED_GAMERS = ["skyvault_rho"]
# The load times, from the first up to but without the second, that the job withdraws unless told otherwise.
WITHDRAWN_LOADS = (dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc))


def relocate(spark: SparkSession, target: str, locations: DataFrame) -> DataFrame:
    """Give every event in the enriched table at ``target`` its present place; return all rows with ``relocated``."""
    finish_rewrites(spark, target)
    rows = Scratch(spark, "relocate").save(corrections.relocate(read_stored(spark, target), locations))
    rewrite_changed(spark, target, rows)
    return rows.select(*ENRICHED_COLUMNS, "relocated")


def relocate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, zone, local time and labels of all enriched events by the present location table."""
    _, target = _target_copy(spark, data_dir, "relocate")
    return relocate(spark, target, read_table(spark, data_dir, "ip_ranges"))


def unify_names(spark: SparkSession, target: str) -> DataFrame:
    """Store each gamer of the enriched table at ``target`` under one spelling; return all rows with ``original_name``."""
    finish_rewrites(spark, target)
    rows = Scratch(spark, "names").save(corrections.unify_names(read_stored(spark, target)))
    rewrite_changed(spark, target, rows)
    return rows.select(*ENRICHED_COLUMNS, "original_name")


def unify_gamer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table with one spelling per gamer."""
    _, target = _target_copy(spark, data_dir, "names")
    return unify_names(spark, target)


def _erase_from(spark: SparkSession, path: str, schema: str, by: str, predicate: Column) -> tuple[int, int, list[str]]:
    """Delete matching rows; return the number removed, the number kept, and the partitions written."""
    finish_rewrites(spark, path)
    before = spark.read.schema(schema).parquet(path).count()
    written = delete_rows(spark, path, schema, by, predicate)
    kept = spark.read.schema(schema).parquet(path).count()
    return before - kept, kept, written


def _delete_landed(spark: SparkSession, landing: str, predicate: Column, consumers: list[str] | None) -> tuple[int, int]:
    """Delete landing rows; return the number removed and kept.

    ``consumers`` do not receive rows again that they had before, unless part
    of the same load is still pending.
    """
    schema = f"{LANDING_SCHEMA}, {LOAD_COLUMN} string"
    pending = {consumer: change_stream.pending_loads(spark, landing, schema, consumer) for consumer in consumers or []}
    removed, kept, written = _erase_from(spark, landing, schema, LOAD_COLUMN, predicate)
    for consumer, waiting in pending.items():
        for load_id in written:
            if load_id not in waiting:
                change_stream.skip_load(spark, consumer, load_id)
    return removed, kept


def erase(
    spark: SparkSession, names: list[str], raw: str, quarantine: str, landing: str, enriched: str, consumers: list[str] | None = None
) -> dict[str, tuple[int, int]]:
    """Erase the records of the gamers ``names`` from the raw documents, the quarantine, the landing and the enriched table.

    Names are compared exactly.  The files they came from still count as
    loaded, so no later load brings them back.  ``consumers`` of the landing
    table do not receive rows again that they had before, unless part of the
    same load is still pending.  Returns the rows removed and kept per table.
    """
    load = f", {LOAD_COLUMN} string"
    documents = _erase_from(spark, raw, loading.RAW_SCHEMA + load, LOAD_COLUMN, erasure.document_names("raw_log", names))
    lines = _erase_from(spark, quarantine, loading.QUARANTINE_SCHEMA + load, LOAD_COLUMN, erasure.text_names("raw_log", names))
    landed = _delete_landed(spark, landing, F.col("user_login").isin(names), consumers)
    finish_rewrites(spark, enriched)
    theirs = F.col("gamer_name").isin(names)
    before = read_stored(spark, enriched).count()
    rewrite_touched(spark, enriched, read_stored(spark, enriched).where(theirs), lambda rows: keep_unless(rows, theirs))
    kept = read_stored(spark, enriched).count()
    return {
        "log_documents": (documents[0] + lines[0], documents[1] + lines[1]),
        "log_landing": landed,
        "enriched_logs": (before - kept, kept),
    }


def erase_gamers(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Load the staged lines into a raw table, then erase gamers from it and from the landing and enriched tables."""
    work, enriched = _target_copy(spark, data_dir, "erase")
    raw, quarantine, landing = f"{work}/raw", f"{work}/quarantine", f"{work}/landing"
    loading.load_raw(spark, read_table(spark, data_dir, "log_documents"), raw, f"{work}/raw_loaded_files", quarantine, FEEDS)
    loading.create_landing(spark, read_table(spark, data_dir, "log_landing"), landing)
    report = erase(spark, names or ERASED_GAMERS, raw, quarantine, landing, enriched)
    return spark.createDataFrame([(table, *counts) for table, counts in report.items()], "table_name string, removed long, kept long")


def withdraw(
    spark: SparkSession, start: dt.datetime, end: dt.datetime, landing: str, enriched: str, locations: DataFrame, consumers: list[str] | None = None
) -> None:
    """Take back the landing rows loaded from ``start`` up to but without ``end``, and what came of them.

    Enriched rows go if a withdrawn row has their event key (null equals
    null).  Where other landing rows hold the same event, their enriched form
    takes that place.  Files that keep no landing row can be loaded again.
    ``consumers`` of the landing table do not receive its remaining rows anew.

    The landing rows go last: a run that stopped before can simply be repeated.
    """
    finish_rewrites(spark, landing)
    finish_rewrites(spark, enriched)
    scratch = Scratch(spark, "withdraw")
    faulty = (F.col("load_ltz") >= F.lit(start)) & (F.col("load_ltz") < F.lit(end))
    withdrawn, left = read_landing(spark, landing).where(faulty), keep_unless(read_landing(spark, landing), faulty)

    place = [PARTITION_COLUMN, LOAD_COLUMN]
    touched = matched_rows(read_stored(spark, enriched), withdrawn, EVENT_KEY, LANDING_EVENT_KEY, null_safe=True)
    touched = scratch.save(touched.select(*EVENT_KEY, *place).distinct())
    # An event's new rows go where its first old ones were.
    removed = touched.groupBy(*EVENT_KEY, PARTITION_COLUMN).agg(F.min(LOAD_COLUMN).alias(LOAD_COLUMN))
    others = enrich_logs(matched_rows(left, removed, LANDING_EVENT_KEY, EVENT_KEY, null_safe=True), locations)
    old = removed.toDF("name", "time", "event", *place)
    same = F.col("gamer_name").eqNullSafe(F.col("name")) & F.col("game_event_utc").eqNullSafe(F.col("time")) & F.col("game_event_name").eqNullSafe(F.col("event"))
    instead = scratch.save(others.join(old, same).select(*ENRICHED_COLUMNS, *place))
    rewrite_touched(
        spark,
        enriched,
        touched,
        lambda rows: unmatched_rows(rows, removed, EVENT_KEY, null_safe=True, broadcast_keys=0).unionByName(instead),
    )

    names = F.col("log_file_name").alias("file_name")
    loading.free_files(spark, landing, withdrawn.select(names).distinct().join(left.select(names).distinct(), "file_name", "left_anti"))
    _delete_landed(spark, landing, faulty, consumers)


def withdraw_loads(spark: SparkSession, data_dir: str, start: dt.datetime = WITHDRAWN_LOADS[0], end: dt.datetime = WITHDRAWN_LOADS[1]) -> DataFrame:
    """The enriched table after faulty loads were taken back from it and from the landing table."""
    work, enriched = _target_copy(spark, data_dir, "withdraw")
    landing = f"{work}/landing"
    loading.create_landing(spark, read_table(spark, data_dir, "log_landing"), landing)
    withdraw(spark, start, end, landing, enriched, read_table(spark, data_dir, "ip_ranges"))
    return read_enriched(spark, enriched)


def normalise_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the location table by one in which a join on the /16 key finds every address once."""
    path = f"{work_dir(spark, 'ranges')}/ip_ranges"
    read_table(spark, data_dir, "ip_ranges").write.parquet(path)
    rewrite(spark, path, ranges.normalise_ranges(spark.read.parquet(path)), [])
    return spark.read.parquet(path)


def time_of_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of hours and their labels; return each label's hours and the enriched events in them."""
    path = f"{work_dir(spark, 'labels')}/time_of_day"
    time_of_day_lookup(spark).write.mode("overwrite").parquet(path)
    return kpis.label_hours(spark.read.parquet(path), read_table(spark, data_dir, "enriched_logs"))
