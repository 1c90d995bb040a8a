"""Following log lines from their file through the landing table to the enriched table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.documents import is_json_object, parse_document
from logloom.functions.once import with_columns_once
from logloom.operators.merge import matched_rows
from logloom.operators.quality import unlocated_events
from logloom.sources.loading import FILE_LIST_BROADCAST_ROWS
from logloom.sources.tables import EVENT_KEY, LANDING_EVENT_KEY, broadcast_if_small

LINE = ["file_name", "file_row"]


def trace_lines(lines: DataFrame, landing: DataFrame, ranges: DataFrame, enriched: DataFrame) -> DataFrame:
    """How far each line got: one row per file name and line number of ``lines`` or ``landing``.

    ``outcome`` is the first that applies: ``malformed`` (the staged line is
    not a JSON object), ``pending`` (no row of its file has landed), ``lost``
    (others of its file have), the reason why the enrichment drops the landed
    row (see ``unlocated_events``), ``not_merged`` (its event is not in
    ``enriched``) or ``enriched``.  Event keys match null for null.

    Each step only adds facts about lines, which meet in one grouping.
    """
    landed_line = [F.col("log_file_name").alias("file_name"), F.col("log_file_row_id").alias("file_row")]
    parsed = with_columns_once(lines.select(*LINE, "raw_log"), {"_doc": parse_document("raw_log")})
    staged = parsed.select(*LINE, F.lit(True).alias("staged"), (~is_json_object("_doc")).alias("malformed"))
    landed = landing.select(*landed_line, "load_ltz", F.lit(True).alias("landed"))
    dropped = unlocated_events(landing, ranges).select(*landed_line, "reason")
    # Rows without a time are dropped before, and would all share a few keys.
    timed = landing.where(F.col("datetime_iso8601").isNotNull())
    merged = matched_rows(timed, enriched, LANDING_EVENT_KEY, EVENT_KEY, null_safe=True).select(*landed_line, F.lit(True).alias("merged"))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [staged, landed, dropped, merged])
    known = facts.groupBy(*LINE).agg(*[F.max(name).alias(name) for name in facts.columns if name not in LINE])

    files = landing.select(F.col("log_file_name").alias("file_name"), F.lit(True).alias("file_landed")).distinct()
    known = known.join(broadcast_if_small(files, FILE_LIST_BROADCAST_ROWS), "file_name", "left")
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("file_landed").isNull(), "pending")
        .when(F.col("landed").isNull(), "lost")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("merged").isNull(), "not_merged")
        .otherwise("enriched")
    )
    return known.select(*LINE, F.coalesce("staged", F.lit(False)).alias("staged"), "load_ltz", outcome.alias("outcome"))
