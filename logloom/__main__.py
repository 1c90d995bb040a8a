"""Run one job or report from the command line.

    python -m logloom <job> <data_dir> [--output PATH] [--show N]

``<job>`` is the name of a function in ``logloom.plans`` (for example
``enrich_logs`` or ``kpi_engagement``).  With ``--output`` the result is
written as Parquet; otherwise ``--show`` rows are printed.

These commands work on real files and tables in place:

    python -m logloom files --stage PATH
    python -m logloom ingest --stage PATH --landing PATH --quarantine PATH --checkpoint PATH [--feed NAME] [--once]
    python -m logloom merge --landing PATH --ranges PATH --target PATH --consumer PATH [--every PERIOD] [--once]
    python -m logloom refresh --stage PATH --landing PATH --quarantine PATH --checkpoint PATH --consumer PATH --ranges PATH --target PATH [--every PERIOD] [--once]
    python -m logloom sessions --landing PATH --consumer PATH --sessions PATH [--every PERIOD] [--once]
    python -m logloom compact-landing --landing PATH [--consumer PATH ...]
    python -m logloom compact-enriched --target PATH

``files`` lists a stage from its metadata.  ``ingest`` loads staged files into
the landing table as they arrive, and ``merge`` enriches landed rows and adds
unseen events to the target table; ``refresh`` does both at once.  ``sessions``
keeps a table of play sessions.  They run until stopped, or with ``--once``
until the backlog is done, and resume from their checkpoint or consumer folder.  The last two merge small data files; name
every consumer of the landing table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from logloom.plans import corrections, documents, enrichment, loading, maintenance, reports
from logloom.sources import compaction, stage
from logloom.sources.loading import create_landing
from logloom.sources.tables import ENRICHED_SCHEMA, LANDING_SCHEMA, copy_enriched, table_exists
from logloom.streaming import ingest, refresh, sessions
from logloom.streaming import merge as stream_merge

PLAN_MODULES = (enrichment, reports, documents, loading, maintenance, corrections)

# Settings that suit these jobs on a cluster; a submitting user's own
# configuration takes precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
}


def find_job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def session(name: str) -> SparkSession:
    submitted = SparkConf()
    builder = SparkSession.builder.appName(f"logloom-{name}")
    for key, value in RECOMMENDED_CONF.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def list_stage(args: argparse.Namespace) -> None:
    files = stage.list_files(session("files"), args.stage)
    files.orderBy("file_name").show(args.show, truncate=False)


def start_landing(spark: SparkSession, path: str) -> None:
    if not table_exists(spark, path):
        create_landing(spark, spark.createDataFrame([], LANDING_SCHEMA), path)


def ingest_files(args: argparse.Namespace) -> None:
    spark = session("ingest")
    start_landing(spark, args.landing)
    trigger = {"availableNow": True} if args.once else None
    ingest.start_ingest(
        spark, args.stage, args.landing, args.quarantine, args.checkpoint, args.feed, trigger
    ).awaitTermination()


def create_target(spark: SparkSession, path: str) -> None:
    if not table_exists(spark, path):
        copy_enriched(spark, spark.createDataFrame([], ENRICHED_SCHEMA), path)


def merge_landed(args: argparse.Namespace) -> None:
    spark = session("merge")
    ranges = spark.read.parquet(args.ranges)
    create_target(spark, args.target)
    if args.once:
        stream_merge.catch_up(spark, args.landing, args.consumer, ranges, args.target)
    else:
        stream_merge.start_merge_stream(
            spark, args.landing, args.consumer, ranges, args.target, args.every
        ).awaitTermination()


def refresh_tables(args: argparse.Namespace) -> None:
    spark = session("refresh")
    start_landing(spark, args.landing)
    create_target(spark, args.target)
    paths = [spark, args.stage, args.landing, args.quarantine, args.checkpoint, args.consumer, spark.read.parquet(args.ranges), args.target]
    if args.once:
        refresh.refresh_now(*paths)
    else:
        refresh.start_refresh(*paths, merge_every=args.every)
        spark.streams.awaitAnyTermination()


def follow_sessions(args: argparse.Namespace) -> None:
    trigger = None if args.once else {"processingTime": args.every}
    sessions.follow_sessions(session("sessions"), args.landing, args.consumer, args.sessions, trigger).awaitTermination()


def compact_landing_table(args: argparse.Namespace) -> None:
    merged = compaction.compact_landing(session("compact"), args.landing, args.consumer)
    print(f"merged into {merged}" if merged else "nothing to merge")


def compact_enriched_table(args: argparse.Namespace) -> None:
    print(f"partitions merged: {compaction.compact_enriched(session('compact'), args.target)}")


# Each command with the paths it needs.
COMMANDS = {
    "files": (list_stage, ["stage"]),
    "ingest": (ingest_files, ["stage", "landing", "quarantine", "checkpoint"]),
    "merge": (merge_landed, ["landing", "ranges", "target", "consumer"]),
    "refresh": (refresh_tables, ["stage", "landing", "quarantine", "checkpoint", "consumer", "ranges", "target"]),
    "sessions": (follow_sessions, ["landing", "consumer", "sessions"]),
    "compact-landing": (compact_landing_table, ["landing"]),
    "compact-enriched": (compact_enriched_table, ["target"]),
}


def run_command(name: str, argv: list[str]) -> None:
    command, paths = COMMANDS[name]
    parser = argparse.ArgumentParser(prog=f"python -m logloom {name}")
    for path in paths:
        parser.add_argument(f"--{path}", required=True)
    if name == "files":
        parser.add_argument("--show", type=int, default=1000)
    elif not name.startswith("compact"):
        parser.add_argument("--once", action="store_true")
    if name == "compact-landing":
        parser.add_argument("--consumer", action="append", default=[])
    if name == "ingest":
        parser.add_argument("--feed", default="pipeline")
    if name in ("merge", "refresh", "sessions"):
        parser.add_argument("--every", default=stream_merge.MERGE_PERIOD)
    command(parser.parse_args(argv))


def main(argv: list[str]) -> None:
    if argv and argv[0] in COMMANDS:
        return run_command(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="python -m logloom")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    result = find_job(args.job)(session(args.job), args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
