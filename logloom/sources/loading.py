"""Loading staged lines into the raw document table and the landing table.

Both loads are file-level and idempotent: a file already loaded into a table
is skipped, so rerunning a load adds nothing.  A load leaves a start mark
before its first write and records its files last.  One that stopped in
between is emptied by the next load, which then loads its files again, so a
stop at any point neither loses nor repeats a line.  Lines that are not JSON objects
(and, for the landing table, lines with other problems) go to a quarantine
table with the reason, instead of failing the load.

The landing table is written as one ``load_id=<run>`` folder per load.  A run
can then read back exactly the rows it added (partition pruning on
``load_id``), and readers that select the landing columns never see
``load_id``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.documents import is_json_object, parse_document
from logloom.functions.once import with_columns_once
from logloom.operators.quality import line_problems
from logloom.sources import stage
from logloom.sources.rewrite import finish_rewrites
from logloom.sources.scratch import Scratch
from logloom.sources.tables import (
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    broadcast_if_small,
    finished_writes,
    mark_start,
    marked_starts,
    partition_values,
    remove_own_folder,
    table_exists,
)

RAW_SCHEMA = "file_name string, file_row bigint, raw_log variant"
LOADED_FILES_SCHEMA = "file_name string, load_id string"
QUARANTINE_SCHEMA = "file_name string, file_row bigint, reason string, raw_log string"

# Loaded-file lists up to this size are broadcast to the anti join.
FILE_LIST_BROADCAST_ROWS = 1_000_000


def new_load_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def load_time_literal() -> Column:
    """The next whole second as a literal, identical in every query of one run
    (``current_timestamp`` is fixed per query only) and never before its start."""
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(microseconds=999_999)
    return F.lit(now.replace(microsecond=0)).cast("timestamp")


def unloaded_lines(lines: DataFrame, loaded_names: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Lines of files whose name is not in ``loaded_names`` (one column of names)."""
    names = broadcast_if_small(loaded_names.distinct().toDF("_loaded"), FILE_LIST_BROADCAST_ROWS)
    return lines.join(names, lines[name_col] == names["_loaded"], "left_anti")


def quarantine(lines: DataFrame, quarantine_path: str, load_id: str, only_malformed: bool = False) -> None:
    """Write the problem lines of one load to its part of the quarantine table."""
    if only_malformed:
        parsed = with_columns_once(lines, {"_doc": parse_document("raw_log")})
        bad = parsed.where(~is_json_object("_doc")).withColumn("reason", F.lit("malformed_json"))
    else:
        bad = line_problems(lines).where(F.col("reason").isNotNull())
    bad.select("file_name", "file_row", "reason", "raw_log").write.mode("overwrite").parquet(
        f"{quarantine_path.rstrip('/')}/load_id={load_id}"
    )


def _loaded_names(spark: SparkSession, table_path: str, history_path: str, table_schema: str, name_col: str) -> DataFrame:
    """File names already loaded into a ``load_id``-partitioned table.

    Answered from the table's small file history; files of a load that stopped
    halfway are not in it.  Parts of the table without a start mark or history
    (a table started from existing rows) are read once and recorded.
    """
    known = finished_writes(spark, history_path, "load_id") | marked_starts(spark, history_path)
    for load_id in sorted(partition_values(spark, table_path, "load_id") - known):
        rows = spark.read.schema(table_schema + ", load_id string").parquet(table_path).where(F.col("load_id") == load_id)
        _record_files(rows.select(F.col(name_col).alias("file_name")), history_path, load_id)
    return _history(spark, history_path).select("file_name")


def _withdrawn_path(history_path: str) -> str:
    return f"{history_path.rstrip('/')}_withdrawn"


def _history(spark: SparkSession, history_path: str) -> DataFrame:
    """The file history: each loaded file with its load, without files that were withdrawn from that load."""
    if not table_exists(spark, history_path):
        return spark.createDataFrame([], LOADED_FILES_SCHEMA)
    history = spark.read.schema(LOADED_FILES_SCHEMA).parquet(history_path)
    if not table_exists(spark, _withdrawn_path(history_path)):
        return history
    withdrawn = spark.read.schema(LOADED_FILES_SCHEMA).parquet(_withdrawn_path(history_path))
    return history.join(withdrawn, ["file_name", "load_id"], "left_anti")


def _empty_stopped_loads(spark: SparkSession, table_path: str, history_path: str, quarantine_path: str, table_schema: str) -> None:
    """Take back what loads wrote that stopped before their end; their files are then loaded anew."""
    for load_id in sorted(marked_starts(spark, history_path) - finished_writes(spark, history_path, "load_id")):
        for path, schema in ((table_path, table_schema), (quarantine_path, QUARANTINE_SCHEMA), (history_path, "file_name string")):
            part = f"{path.rstrip('/')}/load_id={load_id}"
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(part)


def _record_files(todo: DataFrame, history_path: str, load_id: str) -> None:
    """Write the load's file names; the marker file Spark adds at the end makes the load count as finished."""
    names = todo.select("file_name").distinct().write.mode("overwrite")
    names.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(f"{history_path.rstrip('/')}/load_id={load_id}")


class MalformedLinesError(ValueError):
    """Raised by a strict load when staged lines are not JSON objects."""


def _check_strict(todo: DataFrame, on_bad: str) -> None:
    if on_bad not in ("quarantine", "raise"):
        raise ValueError("on_bad must be 'quarantine' or 'raise'")
    if on_bad == "raise":
        parsed = with_columns_once(todo, {"_doc": parse_document("raw_log")})
        bad = parsed.where(~is_json_object("_doc")).select("file_name", "file_row").limit(5).collect()
        if bad:
            where = ", ".join(f"{r.file_name}:{r.file_row}" for r in bad)
            raise MalformedLinesError(f"lines that are not JSON objects, e.g. {where}")


def load_raw(
    spark: SparkSession,
    lines: DataFrame,
    raw_path: str,
    history_path: str,
    quarantine_path: str,
    feeds: list[str],
    on_bad: str = "quarantine",
) -> str | None:
    """Load the documents of not-yet-loaded files of ``feeds`` into the raw table.

    The run's documents go to ``raw_path/load_id=<id>`` and its file names to
    the history; the id is returned, or None when there was nothing to load.
    Lines that are not JSON objects are quarantined, or, with
    ``on_bad="raise"``, make the load fail before anything is written.
    """
    _empty_stopped_loads(spark, raw_path, history_path, quarantine_path, RAW_SCHEMA)
    loaded = _loaded_names(spark, raw_path, history_path, RAW_SCHEMA, "file_name")
    todo = unloaded_lines(stage.in_feeds(lines, feeds), loaded)
    if todo.isEmpty():
        return None
    _check_strict(todo, on_bad)
    load_id = new_load_id()
    mark_start(spark, history_path, load_id)
    parsed = with_columns_once(todo.select("file_name", "file_row", "raw_log"), {"_doc": parse_document("raw_log")})
    parsed.where(is_json_object("_doc")).select("file_name", "file_row", F.col("_doc").alias("raw_log")).write.mode(
        "overwrite"
    ).parquet(f"{raw_path.rstrip('/')}/load_id={load_id}")
    quarantine(todo, quarantine_path, load_id, only_malformed=True)
    _record_files(todo, history_path, load_id)
    return load_id


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    if not table_exists(spark, raw_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA + ", load_id string").parquet(raw_path).select("file_name", "file_row", "raw_log")


def append_raw(spark: SparkSession, documents: DataFrame, raw_path: str) -> str:
    """Append documents (``file_name, file_row, raw_log``) as a load of their own."""
    load_id = f"manual-{new_load_id()}"
    documents.select("file_name", "file_row", "raw_log").write.mode("overwrite").parquet(
        f"{raw_path.rstrip('/')}/load_id={load_id}"
    )
    return load_id


def delete_raw(spark: SparkSession, raw_path: str, predicate: Column) -> None:
    """Delete raw documents where ``predicate`` is true (NULL keeps the row), through staging."""
    current = spark.read.schema(RAW_SCHEMA + ", load_id string").parquet(raw_path)
    kept = current.where(~F.coalesce(predicate, F.lit(False)))
    staging = f"{raw_path.rstrip('/')}_staging-{new_load_id()}"
    kept.write.mode("errorifexists").partitionBy("load_id").parquet(staging)
    spark.read.schema(RAW_SCHEMA + ", load_id string").parquet(staging).write.mode("overwrite").partitionBy(
        "load_id"
    ).parquet(raw_path)
    remove_own_folder(spark, staging)


def truncate_raw(spark: SparkSession, raw_path: str, history_path: str) -> None:
    """Empty the raw table and forget its load history, keeping both schemas."""
    spark.createDataFrame([], RAW_SCHEMA + ", load_id string").write.mode("overwrite").partitionBy("load_id").parquet(
        raw_path
    )
    spark.createDataFrame([], LOADED_FILES_SCHEMA).write.mode("overwrite").partitionBy("load_id").parquet(history_path)


def loaded_files_path(landing_path: str) -> str:
    """The landing table's file history: one row per loaded file, partitioned by load id."""
    return f"{landing_path.rstrip('/')}_loaded_files"


def loaded_landing_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Names of the files already in the landing table (see ``_loaded_names``)."""
    return _loaded_names(spark, landing_path, loaded_files_path(landing_path), LANDING_SCHEMA, "log_file_name")


def copy_history(spark: SparkSession, landing_path: str, load_ids: list[str], new_id: str) -> None:
    """Record the files of ``load_ids`` under ``new_id`` as well, for a load that takes their place."""
    loaded_landing_files(spark, landing_path)  # also records loads that have no history yet
    history = loaded_files_path(landing_path)
    _record_files(_history(spark, history).where(F.col("load_id").isin(load_ids)), history, new_id)


def free_files(spark: SparkSession, landing_path: str, names: DataFrame) -> None:
    """Let later loads take the files in ``names`` (one column ``file_name``) again.

    The history keeps its entries; a list beside it says which no longer count.
    """
    loaded_landing_files(spark, landing_path)  # also records loads that have no history yet
    history = loaded_files_path(landing_path)
    freed = _history(spark, history).join(names, "file_name", "left_semi")
    freed.select("file_name", "load_id").write.mode("append").parquet(_withdrawn_path(history))


def load_landing(
    spark: SparkSession,
    lines: DataFrame,
    landing_path: str,
    quarantine_path: str,
    feed: str = "pipeline",
    load_id: str | None = None,
    on_bad: str = "quarantine",
) -> str | None:
    """Load the not-yet-loaded files of ``feed`` into the landing table.

    A file counts as loaded when its name appears in the landing table (as
    recorded in its file history).  The run's rows go to
    ``landing_path/load_id=<id>``, then the run's file names to the history;
    the id is returned, or None when there was nothing to load.  Lines that
    are not JSON objects are quarantined, not loaded; with ``on_bad="raise"``
    they make the load fail before anything is written.

    Staged files are read once: their lines go to a scratch table, from which
    the steps of the load take them.
    """
    finish_rewrites(spark, landing_path)
    _empty_stopped_loads(spark, landing_path, loaded_files_path(landing_path), quarantine_path, LANDING_SCHEMA)
    todo = unloaded_lines(stage.in_feeds(lines, [feed]), loaded_landing_files(spark, landing_path))
    scratch = Scratch(spark, "load")
    todo = scratch.save(todo.select("file_name", "file_row", "raw_log"))
    try:
        if todo.isEmpty():
            return None
        _check_strict(todo, on_bad)
        load_id = load_id or new_load_id()
        mark_start(spark, loaded_files_path(landing_path), load_id)
        rows = stage.landing_rows(todo, load_time_literal())
        rows.select(*LANDING_COLUMNS).write.mode("overwrite").parquet(f"{landing_path.rstrip('/')}/load_id={load_id}")
        quarantine(todo, quarantine_path, load_id, only_malformed=True)
        _record_files(todo, loaded_files_path(landing_path), load_id)
        return load_id
    finally:
        scratch.drop(todo)


def read_load(spark: SparkSession, landing_path: str, load_id: str) -> DataFrame:
    """The rows one landing load added."""
    return (
        spark.read.schema(LANDING_SCHEMA + ", load_id string")
        .parquet(landing_path)
        .where(F.col("load_id") == load_id)
        .select(*LANDING_COLUMNS)
    )


def create_landing(spark: SparkSession, rows: DataFrame, landing_path: str, load_id: str = "initial") -> None:
    """Start a landing table from existing rows (e.g. an earlier system's export)."""
    rows.select(*LANDING_COLUMNS).write.mode("errorifexists").parquet(f"{landing_path.rstrip('/')}/load_id={load_id}")


def truncate_landing(spark: SparkSession, landing_path: str) -> None:
    """Remove every landing row, keeping the schema; the load history goes with them."""
    empty = spark.createDataFrame([], LANDING_SCHEMA + ", load_id string")
    empty.write.mode("overwrite").partitionBy("load_id").parquet(landing_path)
    spark.createDataFrame([], LOADED_FILES_SCHEMA).write.mode("overwrite").partitionBy("load_id").parquet(
        loaded_files_path(landing_path)
    )
