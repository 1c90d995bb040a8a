"""Merging the many small files that frequent loads leave in a table.

Small loads are rewritten together under a load id of their own; their rows
stay as they are.  See ``sources.rewrite`` for what happens when a job stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources import loading
from logloom.sources.rewrite import FILE_BYTES, data_files, finish_rewrites, partition_folders, rewrite, stored_partitions
from logloom.sources.tables import LANDING_SCHEMA, LOAD_COLUMN, PARTITION_COLUMN
from logloom.streaming import change_stream

LANDING_LOADS_SCHEMA = f"{LANDING_SCHEMA}, {LOAD_COLUMN} string"


def _partition_value(column: str) -> Column:
    """The value of ``column`` in a data file's path, as the folder is named."""
    return F.regexp_extract("file_path", f"/{column}=([^/]+)/", 1)


def compact_landing(spark: SparkSession, landing: str, consumers: list[str], file_bytes: int = FILE_BYTES) -> str | None:
    """Merge small loads of the landing table that every consumer in ``consumers`` has received.

    Loads that a consumer has pending wait for the next compaction, so its
    position stays as it is.  Name all consumers of the table: one that is left
    out would receive the merged rows again.  The merged loads' files still
    count as loaded.  Returns the id of the new load, or None if there was
    nothing to merge.
    """
    finish_rewrites(spark, landing)
    files = data_files(spark, landing).withColumn(LOAD_COLUMN, _partition_value(LOAD_COLUMN))
    loads = files.groupBy(LOAD_COLUMN).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("files"))
    pending = set().union(*[change_stream.pending_loads(spark, landing, LANDING_LOADS_SCHEMA, consumer) for consumer in consumers])
    # One row per load since the last compaction.
    small = [load for load in loads.where(F.col("bytes") < file_bytes).collect() if load[LOAD_COLUMN] not in pending]
    if sum(load["files"] for load in small) < 2:
        return None
    names, merged = [load[LOAD_COLUMN] for load in small], f"compacted-{loading.new_load_id()}"
    loading.copy_history(spark, landing, names, merged)
    for consumer in consumers:
        change_stream.skip_load(spark, consumer, merged)
    stored = spark.read.schema(LANDING_LOADS_SCHEMA).parquet(landing)
    rows = stored.where(F.col(LOAD_COLUMN).isin(names)).withColumn(LOAD_COLUMN, F.lit(merged))
    rewrite(spark, landing, rows, [LOAD_COLUMN], replaced=[f"{LOAD_COLUMN}={name}" for name in names])
    return merged


def _small_loads(files: DataFrame, file_bytes: int) -> DataFrame:
    """Partitions of the enriched table worth merging: month and load id."""
    named = files.select("bytes", *[_partition_value(name).alias(name) for name in (PARTITION_COLUMN, LOAD_COLUMN)])
    # A standing merge that stopped may write its newest load again, so that load stays by itself.
    stream = F.regexp_extract(LOAD_COLUMN, r"^(merge-.+)-\d+$", 1)
    batch = F.regexp_extract(LOAD_COLUMN, r"^merge-.+-(\d+)$", 1).try_cast("long")
    loads = named.groupBy(PARTITION_COLUMN, LOAD_COLUMN).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("files"))
    loads = loads.select("*", stream.alias("stream"), batch.alias("batch"))
    newest = loads.where("stream <> ''").groupBy("stream").agg(F.max("batch").alias("newest"))
    settled = loads.join(F.broadcast(newest), "stream", "left").where("newest is null or batch < newest")
    small = settled.where(F.col("bytes") < file_bytes)
    month = Window.partitionBy(PARTITION_COLUMN)
    wanted = F.ceil(F.sum("bytes").over(month) / file_bytes)
    return small.withColumn("spare", F.sum("files").over(month) - wanted).where("spare > 0").select(PARTITION_COLUMN, LOAD_COLUMN)


def compact_enriched(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge small loads of each month of the enriched table; return how many partitions were merged."""
    finish_rewrites(spark, table)
    small = [tuple(row) for row in _small_loads(data_files(spark, table), file_bytes).collect()]
    if not small:
        return 0
    rows = stored_partitions(spark, table, small).withColumn(LOAD_COLUMN, F.lit(f"compacted-{loading.new_load_id()}"))
    rewrite(spark, table, rows, [PARTITION_COLUMN, LOAD_COLUMN], partition_folders(small))
    return len(small)
