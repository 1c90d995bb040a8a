"""Merging small files of the landing and the enriched table.  All log lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from logloom.sources import compaction, loading, rewrite
from logloom.sources.tables import copy_enriched, read_enriched, read_landing, read_table, work_dir, write_enriched
from logloom.streaming import change_stream
from logloom.streaming.merge import LANDING_STREAM_SCHEMA as SCHEMA
from tests.oracle import rows_of_spark

GOOD = '{"user_login": "ann", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "ip_address": "1.0.0.1"}'


def staged(spark, names):
    rows = [(f"pipeline/{name}.json", n, line) for name in names for n, line in enumerate([GOOD, GOOD, "{broken"], 1)]
    rows += [("pipeline/bad.json", 1, "{broken")]
    lines = spark.createDataFrame(rows, "file_name string, file_row long, raw_log string")
    return lines.withColumn("file_modified", F.lit("2025-01-02").cast("timestamp"))


@pytest.fixture
def landing(spark):
    """A landing table of six loads, of which a consumer has received four."""
    work = work_dir(spark, "compaction")
    path, consumer = f"{work}/landing", f"{work}/consumer"
    loading.load_landing(spark, staged(spark, "a"), path, f"{work}/bad")
    change_stream.create_consumer(spark, path, SCHEMA, consumer)
    for n, name in enumerate("bcdef"):
        loading.load_landing(spark, staged(spark, "abcdef"[: n + 2]), path, f"{work}/bad")
        if name == "d":
            change_stream.consume(spark, path, SCHEMA, consumer, lambda rows, batch_id: None).awaitTermination()
    return path, consumer


def delivered(spark, path, consumer):
    names = []
    handler = lambda rows, batch_id: names.extend(r.log_file_name for r in rows.select("log_file_name").distinct().collect())
    change_stream.consume(spark, path, SCHEMA, consumer, handler).awaitTermination()
    return sorted(names)


def test_landing_keeps_rows_position_and_history(spark, landing):
    path, consumer = landing
    before, files = rows_of_spark(read_landing(spark, path)), rewrite.data_files(spark, path).count()
    assert compaction.compact_landing(spark, path, [consumer])
    assert rewrite.data_files(spark, path).count() <= files - 3
    assert compaction.compact_landing(spark, path, [consumer]) is None
    assert rows_of_spark(read_landing(spark, path)) == before
    # Also the file without a usable line counts as loaded.
    assert loading.load_landing(spark, staged(spark, "abcdef"), path, f"{path}_bad") is None
    assert change_stream.has_data(spark, path, SCHEMA, consumer)
    assert delivered(spark, path, consumer) == ["pipeline/e.json", "pipeline/f.json"]
    assert not change_stream.has_data(spark, path, SCHEMA, consumer)
    assert compaction.compact_landing(spark, path, [consumer])
    assert delivered(spark, path, consumer) == []
    assert rows_of_spark(read_landing(spark, path)) == before


@pytest.mark.parametrize("stop_at", ["_write_text", "empty_partition"])
def test_stopped_landing_compaction(spark, landing, monkeypatch, stop_at):
    path, consumer = landing
    before = rows_of_spark(read_landing(spark, path))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(rewrite, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_landing(spark, path, [consumer])
    assert loading.load_landing(spark, staged(spark, "abcdef"), path, f"{path}_bad") is None
    assert rows_of_spark(read_landing(spark, path)) == before
    assert delivered(spark, path, consumer) == ["pipeline/e.json", "pipeline/f.json"]


def test_enriched_table_keeps_rows_and_newest_batch(spark, odd):
    target = f"{work_dir(spark, 'compaction')}/enriched"
    rows = read_table(spark, odd, "enriched_logs")
    copy_enriched(spark, rows, target)
    for batch in range(4):
        write_enriched(rows.limit(20), target, "append", load_id=f"merge-0a1b-{batch}")
    before, files = rows_of_spark(read_enriched(spark, target)), rewrite.data_files(spark, target).count()
    assert compaction.compact_enriched(spark, target)
    assert rewrite.data_files(spark, target).count() < files
    loads = {r.load_id.split("-20")[0] for r in rewrite.read_stored(spark, target).select("load_id").distinct().collect()}
    assert loads <= {"base", "compacted", "merge-0a1b-3"} and len(loads) >= 2
    assert rows_of_spark(read_enriched(spark, target)) == before
    assert compaction.compact_enriched(spark, target) == 0
