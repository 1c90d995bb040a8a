"""Change streams on an append-only Parquet table.

A consumer sees the rows added to a table after the consumer was created,
each once.  It is a Structured Streaming file source over the table folder,
with its own checkpoint, plus a small table of the data files it has
consumed (``consumed/batch_id=<n>``, one row per file):

* ``create_consumer`` runs the stream once, recording the files present
  without delivering them, so the consumer starts empty.
* ``consume`` runs the stream; each micro-batch calls a handler with the new
  rows, then records the batch's files.  Spark commits its offsets after
  that.  A batch whose files are already recorded was handled before a
  restart and is skipped; a failure between the handler's write and the
  record replays the batch, so handlers should be idempotent
  (the insert-only merge is, for non-null keys).
* ``peek`` and ``has_data`` compare the table's files with the consumed
  ones in a batch query, so reading never advances the consumer.

Only inserts are tracked.  Tables must be written by appending new files
(rewriting a file in place is not seen).  ``sources.compaction`` may merge
files that a consumer has received; it tells the consumer to skip the new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.rewrite import data_files
from logloom.sources.tables import broadcast_if_small, table_exists

FILE = "_source_file"
CONSUMED_SCHEMA = "file_path string, batch_id long"
SKIPPED_SCHEMA = "load_id string"

# File lists up to this many rows are broadcast to anti joins.
FILE_LIST_BROADCAST_ROWS = 1_000_000

# Never skip an old file: late files keep their original modification time.
MAX_FILE_AGE = "36500d"

# A stream lists its table at every trigger.  By default Spark starts a task for each folder, up to 10,000, and each
# reports to the driver; a table with a folder per load needs far fewer.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 32


def _consumed_path(consumer: str) -> str:
    return f"{consumer.rstrip('/')}/consumed"


def _skipped_path(consumer: str) -> str:
    return f"{consumer.rstrip('/')}/skipped"


def _checkpoint(consumer: str) -> str:
    return f"{consumer.rstrip('/')}/checkpoint"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let file listings of this session use few tasks; the setting stays, since a stream lists for as long as it runs."""
    if int(spark.conf.get(LISTING_PARALLELISM)) > LISTING_TASKS:
        spark.conf.set(LISTING_PARALLELISM, LISTING_TASKS)


def table_stream(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of new data files of ``table`` as a stream, tagged with their file."""
    limit_listing_tasks(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(table)
        .withColumn(FILE, F.col("_metadata.file_path"))
    )


def consumed_files(spark: SparkSession, consumer: str) -> DataFrame:
    path = _consumed_path(consumer)
    if table_exists(spark, path):
        return spark.read.schema(CONSUMED_SCHEMA).parquet(path)
    return spark.createDataFrame([], CONSUMED_SCHEMA)


def _batch_recorded(spark: SparkSession, consumer: str, batch_id: int) -> bool:
    return table_exists(spark, f"{_consumed_path(consumer)}/batch_id={batch_id}/_SUCCESS")


def _record(batch: DataFrame, consumer: str, batch_id: int) -> None:
    files = batch.select(F.col(FILE).alias("file_path")).distinct()
    files.write.mode("overwrite").parquet(f"{_consumed_path(consumer)}/batch_id={batch_id}")


def _run(
    spark: SparkSession,
    table: str,
    schema: str,
    consumer: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: dict,
) -> StreamingQuery:
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        if _batch_recorded(spark, consumer, batch_id):
            return
        on_batch(_unskipped(spark, consumer, batch, FILE), batch_id)
        _record(batch, consumer, batch_id)

    return (
        table_stream(spark, table, schema)
        .writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", _checkpoint(consumer))
        .trigger(**trigger)
        .start()
    )


def consumer_exists(spark: SparkSession, consumer: str) -> bool:
    return table_exists(spark, _checkpoint(consumer))


def create_consumer(spark: SparkSession, table: str, schema: str, consumer: str) -> None:
    """Start a consumer at the table's current end: existing rows are never delivered."""
    if consumer_exists(spark, consumer):
        raise FileExistsError(f"consumer already exists: {consumer}")
    q = _run(spark, table, schema, consumer, lambda batch, batch_id: None, {"availableNow": True})
    q.awaitTermination()


def consume(
    spark: SparkSession,
    table: str,
    schema: str,
    consumer: str,
    handler: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliver new rows to ``handler(rows, batch_id)``; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything pending and stops.  The handler gets the table's
    columns only and is not called for an empty batch.
    """
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        if not rows.isEmpty():
            handler(rows, batch_id)

    return _run(spark, table, schema, consumer, on_batch, trigger or {"availableNow": True})


# Up to this many pending files are read by name; more fall back to an anti join.
PENDING_FILES_BY_NAME = 100_000


def skip_load(spark: SparkSession, consumer: str, load_id: str) -> None:
    """Tell a consumer that the files in the folder ``load_id=<load_id>`` hold only rows it has received."""
    spark.createDataFrame([(load_id,)], SKIPPED_SCHEMA).write.mode("append").parquet(_skipped_path(consumer))


def _unskipped(spark: SparkSession, consumer: str, files: DataFrame, path: str) -> DataFrame:
    """Rows of ``files`` whose file, named in the column ``path``, is in no skipped load."""
    if not table_exists(spark, _skipped_path(consumer)):
        return files
    # One name per compaction of the table.
    names = [row.load_id for row in spark.read.schema(SKIPPED_SCHEMA).parquet(_skipped_path(consumer)).collect()]
    return files.where(~F.regexp_extract(path, "/load_id=([^/]+)/", 1).isin(names))


def pending_files(spark: SparkSession, table: str, consumer: str) -> DataFrame:
    """Data files of ``table`` that the consumer has not consumed (column ``file_path``), found by listing them.

    Files without rows stay in this list, since no batch ever delivers a row of theirs.
    """
    files = _unskipped(spark, consumer, data_files(spark, table).select("file_path"), "file_path")
    done = broadcast_if_small(consumed_files(spark, consumer).select("file_path"), FILE_LIST_BROADCAST_ROWS)
    return files.join(done, "file_path", "left_anti")


def peek(spark: SparkSession, table: str, schema: str, consumer: str) -> DataFrame:
    """The rows the consumer has pending, without consuming them.

    The pending files are read by name (a filter on ``_metadata.file_path``
    prunes whole files), so consumed data is not read.  A backlog of more than
    ``PENDING_FILES_BY_NAME`` files is anti-joined instead.
    """
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    rows = spark.read.schema(schema).parquet(table)
    pending = pending_files(spark, table, consumer)
    names = [r.file_path for r in pending.limit(PENDING_FILES_BY_NAME + 1).collect()]
    if len(names) <= PENDING_FILES_BY_NAME:
        return rows.where(F.col("_metadata.file_path").isin(names)).select(*columns)
    tagged = rows.withColumn(FILE, F.col("_metadata.file_path"))
    return tagged.join(pending, tagged[FILE] == pending["file_path"], "left_semi").select(*columns)


def has_data(spark: SparkSession, table: str, schema: str, consumer: str) -> bool:
    """True when the consumer has a row pending; reads pending files only, up to their first row."""
    return not peek(spark, table, schema, consumer).isEmpty()


def pending_loads(spark: SparkSession, table: str, schema: str, consumer: str) -> set[str]:
    """Ids of the loads (``load_id=...`` folders) with a row that the consumer has pending."""
    return {row[0] for row in peek(spark, table, schema, consumer).select("load_id").distinct().collect()}


def with_pending(spark: SparkSession, table: str, schema: str, consumer: str) -> DataFrame:
    """Every row of ``table`` with the column ``pending``: whether the consumer would still receive it."""
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    rows = spark.read.schema(schema).parquet(table).withColumn(FILE, F.col("_metadata.file_path"))
    waiting = pending_files(spark, table, consumer).select(F.col("file_path").alias(FILE), F.lit(True).alias("pending"))
    return rows.join(waiting, FILE, "left").select(*columns, F.coalesce("pending", F.lit(False)).alias("pending"))
