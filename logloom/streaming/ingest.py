"""Standing ingest: load each staged pipeline file into the landing table as
it arrives.

A Structured Streaming file source lists new ``*.json`` files under the
feed folder and reads each whole (line numbers need the whole file).  Every
micro-batch is loaded with ``sources.loading.load_landing``, which skips files
already named in the landing table and quarantines malformed lines; each
batch writes its own ``load_id`` folder, overwritten if the batch is
replayed.  Progress lives in the checkpoint, so a stopped ingest resumes
where it left off, without losing or repeating a file.  Files keep their
original modification time, so the source is told never to skip old files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.sources import loading, stage
from logloom.streaming.change_stream import MAX_FILE_AGE, limit_listing_tasks

INGEST_PERIOD = "1 minute"


def staged_file_stream(
    spark: SparkSession, stage_root: str, feed: str, layout: str = "lines"
) -> DataFrame:
    """New staged files of ``feed`` (``*.json`` at any depth below its folder) as numbered records."""
    limit_listing_tasks(spark)
    source = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", MAX_FILE_AGE)
    source = source.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    files = source.load(f"{stage_root.rstrip('/')}/{feed}")
    return stage.files_to_lines(files, stage_root, layout)


def start_ingest(
    spark: SparkSession,
    stage_root: str,
    landing: str,
    quarantine: str,
    checkpoint: str,
    feed: str = "pipeline",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest; ``trigger`` defaults to a one-minute processing-time trigger."""
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]

    def load(batch: DataFrame, batch_id: int) -> None:
        loading.load_landing(spark, batch, landing, quarantine, feed, load_id=f"ingest-{tag}-{batch_id}")

    return (
        staged_file_stream(spark, stage_root, feed)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": INGEST_PERIOD}))
        .start()
    )


def ingest_now(spark: SparkSession, stage_root: str, landing: str, quarantine: str, checkpoint: str, feed: str = "pipeline") -> None:
    """Load every staged file not yet processed by this checkpoint, then stop."""
    start_ingest(spark, stage_root, landing, quarantine, checkpoint, feed, {"availableNow": True}).awaitTermination()
