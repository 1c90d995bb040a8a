"""The standing merge: enrich newly landed rows and insert-only merge them
into the enriched table.

It consumes the landing table's change stream.  On a processing-time
trigger (five minutes by default) Spark starts a micro-batch only when new
landing files exist, and an empty batch is skipped before any join, so an
idle period reads and writes nothing.  ``catch_up`` processes the whole
backlog now and stops.  Because each batch is merged insert-only and
recorded after the write, a stop at any point followed by a restart from the
same consumer folder loses nothing and inserts no non-null key twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import merge
from logloom.operators.enrich import enrich_logs
from logloom.sources.tables import LANDING_SCHEMA
from logloom.streaming import change_stream

MERGE_PERIOD = "5 minutes"

# Every batch broadcasts the ranges anew, through the driver; a larger range table is joined by a shuffle.
BROADCAST_RANGES = 1_000_000

# The landing table is written in ``load_id=<run>`` folders.
LANDING_STREAM_SCHEMA = LANDING_SCHEMA + ", load_id string"


def merge_batch(spark: SparkSession, ranges: DataFrame, target: str, consumer: str) -> Callable[[DataFrame, int], None]:
    """A batch handler: enrich the landing rows and insert unseen events into ``target``.

    The batch's rows are written under their own load id with dynamic
    partition overwrite, and compared with the target *without* that load, so
    a replayed batch writes exactly the rows of its first attempt again.
    """
    tag = hashlib.sha1(consumer.encode()).hexdigest()[:8]

    def handle(rows: DataFrame, batch_id: int) -> None:
        merge.insert_new(spark, enrich_logs(rows, ranges, broadcast_rows=BROADCAST_RANGES), target, f"merge-{tag}-{batch_id}")

    return handle


def start_merge_stream(
    spark: SparkSession,
    landing: str,
    consumer: str,
    ranges: DataFrame,
    target: str,
    every: str = MERGE_PERIOD,
    handler: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run the gated merge every ``every`` until stopped."""
    handle = handler or merge_batch(spark, ranges, target, consumer)
    landing_cols = [c.split()[0] for c in LANDING_SCHEMA.split(", ")]

    def on_rows(rows: DataFrame, batch_id: int) -> None:
        handle(rows.select(*landing_cols), batch_id)

    return change_stream.consume(
        spark, landing, LANDING_STREAM_SCHEMA, consumer, on_rows, {"processingTime": every}
    )


def catch_up(
    spark: SparkSession,
    landing: str,
    consumer: str,
    ranges: DataFrame,
    target: str,
    handler: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process every pending landing row now, in one or more batches, then stop."""
    handle = handler or merge_batch(spark, ranges, target, consumer)
    landing_cols = [c.split()[0] for c in LANDING_SCHEMA.split(", ")]
    q = change_stream.consume(
        spark,
        landing,
        LANDING_STREAM_SCHEMA,
        consumer,
        lambda rows, batch_id: handle(rows.select(*landing_cols), batch_id),
        {"availableNow": True},
    )
    q.awaitTermination()
