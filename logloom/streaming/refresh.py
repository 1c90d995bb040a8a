"""The standing ingest and the standing merge together: staged files reach the enriched table by themselves.

The ingest appends arriving files to the landing table; the merge follows the
landing table as a change stream.  Each keeps its own progress, so either can
stop at any point and start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.streaming import change_stream, ingest, merge


def follow_landing(spark: SparkSession, landing: str, consumer: str) -> None:
    """Create the merge's consumer at the landing table's present end, unless it exists."""
    if not change_stream.consumer_exists(spark, consumer):
        change_stream.create_consumer(spark, landing, merge.LANDING_STREAM_SCHEMA, consumer)


def start_refresh(
    spark: SparkSession,
    stage_root: str,
    landing: str,
    quarantine: str,
    checkpoint: str,
    consumer: str,
    ranges: DataFrame,
    target: str,
    ingest_every: str = ingest.INGEST_PERIOD,
    merge_every: str = merge.MERGE_PERIOD,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both jobs on existing tables and return their queries, the ingest first.

    Rows that the landing table holds before the first start are not merged.
    """
    follow_landing(spark, landing, consumer)
    loading = ingest.start_ingest(spark, stage_root, landing, quarantine, checkpoint, trigger={"processingTime": ingest_every})
    return loading, merge.start_merge_stream(spark, landing, consumer, ranges, target, merge_every)


def refresh_now(
    spark: SparkSession, stage_root: str, landing: str, quarantine: str, checkpoint: str, consumer: str, ranges: DataFrame, target: str
) -> None:
    """Load every staged file that has arrived and merge what it holds, then stop."""
    follow_landing(spark, landing, consumer)
    ingest.ingest_now(spark, stage_root, landing, quarantine, checkpoint)
    merge.catch_up(spark, landing, consumer, ranges, target)
