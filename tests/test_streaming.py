import datetime as dt
import os

from pyspark.sql import functions as F

from logloom.sources import loading
from logloom.sources.tables import LANDING_COLUMNS, copy_enriched, read_enriched, read_landing, work_dir
from logloom.streaming import change_stream, ingest
from logloom.streaming import merge as stream_merge

SCHEMA = stream_merge.LANDING_STREAM_SCHEMA
RANGES = [("1.0.0.0", "1.0.0.255", 16777216, 16777471, 16777216, "c", "r", "US", "UTC")]
RANGE_SCHEMA = (
    "start_ip string, end_ip string, start_ip_int long, end_ip_int long, join_key long, "
    "city string, region string, country string, timezone string"
)


def _landing_rows(spark, rows):
    # Made-up landing rows: (file, row, gamer, event, utc text, ip).
    load = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(rows, "f string, r long, g string, e string, t string, ip string")
    return df.select(
        F.col("f").alias("log_file_name"),
        F.col("r").alias("log_file_row_id"),
        F.lit(load).cast("timestamp").alias("load_ltz"),
        F.col("t").cast("timestamp_ntz").alias("datetime_iso8601"),
        F.col("e").alias("user_event"),
        F.col("g").alias("user_login"),
        F.col("ip").alias("ip_address"),
    )


def _append(spark, landing, rows, load_id):
    _landing_rows(spark, rows).write.mode("overwrite").parquet(f"{landing}/load_id={load_id}")


def test_consumer_starts_empty_peeks_without_consuming(spark):
    work = work_dir(spark, "cs-test")
    landing, consumer = f"{work}/landing", f"{work}/consumer"
    loading.create_landing(spark, _landing_rows(spark, [("a", 1, "x", "login", "2025-01-01 00:00:00", "1.0.0.1")]), landing)
    change_stream.create_consumer(spark, landing, SCHEMA, consumer)
    assert not change_stream.has_data(spark, landing, SCHEMA, consumer)
    _append(spark, landing, [("b", 1, "y", "login", "2025-01-02 00:00:00", "1.0.0.2")], "b")
    assert change_stream.peek(spark, landing, SCHEMA, consumer).count() == 1
    assert change_stream.peek(spark, landing, SCHEMA, consumer).count() == 1
    delivered = []
    change_stream.consume(spark, landing, SCHEMA, consumer, lambda rows, b: delivered.extend(rows.collect())).awaitTermination()
    assert [r.log_file_name for r in delivered] == ["b"]
    assert not change_stream.has_data(spark, landing, SCHEMA, consumer)
    # Nothing pending: the next run delivers nothing.
    change_stream.consume(spark, landing, SCHEMA, consumer, lambda rows, b: delivered.extend(rows.collect())).awaitTermination()
    assert len(delivered) == 1


def test_gated_merge_replay_inserts_nothing_twice(spark):
    work = work_dir(spark, "merge-test")
    landing, consumer, target = f"{work}/landing", f"{work}/consumer", f"{work}/enriched"
    ranges = spark.createDataFrame(RANGES, RANGE_SCHEMA)
    loading.create_landing(spark, _landing_rows(spark, [("a", 1, "x", "login", "2025-01-01 00:00:00", "1.0.0.1")]), landing)
    change_stream.create_consumer(spark, landing, SCHEMA, consumer)
    empty = spark.createDataFrame([], "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, city string, region string, country string, gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, tod_name string")
    copy_enriched(spark, empty, target)
    _append(
        spark,
        landing,
        [
            ("b", 1, "y", "login", "2025-01-02 00:00:00", "1.0.0.2"),
            ("b", 2, None, "login", "2025-01-02 00:00:00", "1.0.0.2"),
            ("b", 3, "z", "login", "2025-01-02 00:00:00", "9.9.9.9"),
        ],
        "b",
    )
    handle = stream_merge.merge_batch(spark, ranges, target, consumer)
    calls = []

    def fail_once(rows, batch_id):
        handle(rows, batch_id)
        if not calls:
            calls.append(batch_id)
            raise RuntimeError("stop after the write")  # simulated crash for the test

    try:
        stream_merge.catch_up(spark, landing, consumer, ranges, target, handler=fail_once)
    except Exception:
        pass
    stream_merge.catch_up(spark, landing, consumer, ranges, target, handler=fail_once)
    rows = read_enriched(spark, target).collect()
    assert sorted((r.gamer_name or "") for r in rows) == ["", "y"]
    assert not change_stream.has_data(spark, landing, SCHEMA, consumer)


def test_ingest_resumes_and_accepts_old_files(spark):
    work = work_dir(spark, "ingest-test")
    root = work.split(":", 1)[1] if work.startswith("file:") else work
    stage_root, landing = f"{work}/stage", f"{work}/landing"
    loading.create_landing(spark, _landing_rows(spark, [("pipeline/2025/01/01/old.json", 1, "x", "login", "2025-01-01 00:00:00", "1.0.0.1")]), landing)

    def stage_file(name, lines, mtime):
        path = os.path.join(root, "stage", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (mtime, mtime))

    now = dt.datetime.now().timestamp()
    # Made-up staged files: one already loaded, one new, one malformed line.
    stage_file("pipeline/2025/01/01/old.json", ['{"user_login": "x"}'], now - 86400 * 300)
    stage_file("pipeline/2025/06/01/a b.json", ['{"user_login": "p", "user_event": "login", "datetime_iso8601": "2025-06-01 10:00:00"}', '{"bad'], now)
    ck = f"{work}/ck"
    ingest.ingest_now(spark, stage_root, landing, f"{work}/q", ck)
    stage_file("pipeline/2024/12/01/late.json", ['{"user_login": "q", "user_event": "logout", "datetime_iso8601": "2024-12-01T10:00:00Z"}'], now - 86400 * 200)
    ingest.ingest_now(spark, stage_root, landing, f"{work}/q", ck)
    ingest.ingest_now(spark, stage_root, landing, f"{work}/q", ck)
    rows = read_landing(spark, landing).collect()
    got = sorted((r.log_file_name, r.log_file_row_id, r.user_login) for r in rows)
    assert got == [
        ("pipeline/2024/12/01/late.json", 1, "q"),
        ("pipeline/2025/01/01/old.json", 1, "x"),
        ("pipeline/2025/06/01/a b.json", 1, "p"),
    ]
    assert all(r.load_ltz is not None for r in rows)
    bad = spark.read.parquet(f"{work}/q").collect()
    assert [(r.file_name, r.file_row, r.reason) for r in bad] == [("pipeline/2025/06/01/a b.json", 2, "malformed_json")]
    assert set(read_landing(spark, landing).columns) == set(LANDING_COLUMNS)


def test_load_after_unrecorded_write_does_not_reload(spark):
    work = work_dir(spark, "history-test")
    landing = f"{work}/landing"
    # Made-up staged lines of two files.
    lines = spark.createDataFrame(
        [
            ("pipeline/2025/01/01/a.json", 1, '{"user_login": "a", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00"}'),
            ("pipeline/2025/01/01/b.json", 1, '{"user_login": "b", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00"}'),
        ],
        "file_name string, file_row long, raw_log string",
    )
    loading.create_landing(spark, _landing_rows(spark, [("pipeline/2025/01/01/a.json", 1, "a", "login", "2025-01-01 00:00:00", None)]), landing)
    # A load that wrote its landing rows but stopped before recording them.
    _append(spark, landing, [("pipeline/2025/01/01/b.json", 1, "b", "login", "2025-01-01 00:00:00", None)], "stopped")
    assert loading.load_landing(spark, lines, landing, f"{work}/q") is None
    assert read_landing(spark, landing).count() == 2
    assert sorted(r.file_name for r in loading.loaded_landing_files(spark, landing).collect()) == [
        "pipeline/2025/01/01/a.json",
        "pipeline/2025/01/01/b.json",
    ]
    loading.truncate_landing(spark, landing)
    assert loading.load_landing(spark, lines, landing, f"{work}/q") is not None
    assert read_landing(spark, landing).count() == 2


def test_following_a_table_of_many_loads_lists_it_with_few_tasks(spark):
    work = work_dir(spark, "listing-test")
    landing, consumer = f"{work}/landing", f"{work}/consumer"
    rows = _landing_rows(spark, [("a", 1, "x", "login", "2025-01-01 00:00:00", "1.0.0.1")])
    loads = rows.crossJoin(spark.range(60).select(F.concat(F.lit("load-"), "id").alias("load_id")))
    loads.write.partitionBy("load_id").parquet(landing)
    delivered = []
    query = change_stream.consume(spark, landing, SCHEMA, consumer, lambda batch, _: delivered.append(batch.count()))
    query.awaitTermination()
    assert sum(delivered) == 60
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 60
