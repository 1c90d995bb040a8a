import pytest
from pyspark.sql import functions as F

from logloom.operators import merge
from logloom.plans import loading, maintenance
from logloom.sources import loading as loads
from logloom.sources.tables import ENRICHED_COLUMNS, LANDING_COLUMNS, read_enriched, work_dir, write_enriched
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (maintenance.unmatched_events, maintenance.UNMATCHED_EVENTS_SQL),
    (maintenance.merge_new_events, maintenance.MERGE_NEW_EVENTS_SQL),
    (maintenance.merge_new_events_dedup, maintenance.MERGE_NEW_EVENTS_DEDUP_SQL),
    (maintenance.append_enriched, maintenance.APPEND_ENRICHED_SQL),
    (maintenance.build_enriched_table, maintenance.BUILD_ENRICHED_TABLE_SQL),
    (maintenance.matched_events, maintenance.MATCHED_EVENTS_SQL),
    (maintenance.merge_update_matched, maintenance.MERGE_UPDATE_MATCHED_SQL),
    (maintenance.table_snapshot, maintenance.TABLE_SNAPSHOT_SQL),
    (maintenance.delete_events, maintenance.DELETE_EVENTS_SQL),
    (maintenance.dedup_enriched_rows, maintenance.DEDUP_ENRICHED_ROWS_SQL),
    (maintenance.repair_time_labels, maintenance.REPAIR_TIME_LABELS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_job_matches_duckdb(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def test_merge_twice_adds_only_null_key_rows(spark, odd):
    once = maintenance.merge_new_events(spark, odd)
    work = work_dir(spark, "merge-twice")
    target = f"{work}/enriched"
    maintenance.copy_enriched(spark, spark.read.parquet(f"{odd}/enriched_logs.parquet"), target)
    source = maintenance._located(spark, odd)
    merge.insert_new(spark, source, target, "first")
    merge.insert_new(spark, source, target, "second")
    twice = read_enriched(spark, target)
    null_key = source.where(F.col("gamer_name").isNull() | F.col("game_event_utc").isNull() | F.col("game_event_name").isNull())
    assert twice.count() == once.count() + null_key.count()


def stored_files(spark, target):
    """Data files that hold rows, by partition."""
    rows = spark.read.parquet(target).select("event_month", "load_id", "_metadata.file_path").distinct().collect()
    files = {}
    for month, load, path in rows:
        files.setdefault((str(month), load), set()).add(path)
    return files


@pytest.fixture
def two_loads(spark, odd):
    """An enriched table with invented events of one gamer in a load of their own, and each of them twice."""
    target = f"{work_dir(spark, 'two-loads')}/enriched"
    table = spark.read.parquet(f"{odd}/enriched_logs.parquet").where("gamer_name is not null").distinct()
    maintenance.copy_enriched(spark, table, target)
    march = table.where("game_event_utc >= '2025-03-01' and game_event_utc < '2025-04-01'").limit(5)
    write_enriched(march.withColumn("gamer_name", F.lit("invented")).union(march), target, "append", load_id="late")
    return target


def test_delete_rewrites_only_touched_partitions(spark, two_loads):
    before, rows = stored_files(spark, two_loads), read_enriched(spark, two_loads).count()
    maintenance.delete_where(spark, two_loads, gamer="invented")
    after = stored_files(spark, two_loads)
    assert {name for name in before if before[name] != after.get(name)} == {("2025-03-01", "late")}
    assert read_enriched(spark, two_loads).count() == rows - 5


def test_dedup_rewrites_only_touched_partitions_and_can_run_again(spark, two_loads):
    maintenance.delete_where(spark, two_loads, gamer="invented")
    before, rows = stored_files(spark, two_loads), read_enriched(spark, two_loads).count()
    for _ in range(2):
        maintenance.drop_repeated_rows(spark, two_loads)
        after = stored_files(spark, two_loads)
        # The later load held nothing but copies.
        assert {name for name in before if before[name] != after.get(name)} == {("2025-03-01", "base"), ("2025-03-01", "late")}
        assert ("2025-03-01", "late") not in after
        assert read_enriched(spark, two_loads).count() == rows - 5


def test_merge_of_one_load_can_run_again(spark, odd):
    target = f"{work_dir(spark, 'merge-again')}/enriched"
    maintenance.copy_enriched(spark, spark.read.parquet(f"{odd}/enriched_logs.parquet"), target)
    source = maintenance._located(spark, odd)
    merge.insert_new(spark, source, target, "one")
    once = rows_of_spark(read_enriched(spark, target))
    merge.insert_new(spark, source, target, "one")
    assert rows_of_spark(read_enriched(spark, target)) == once


def test_delete_keeps_unknown_and_leaves_no_empty_month(spark, odd):
    work = work_dir(spark, "delete")
    target = f"{work}/enriched"
    base = spark.read.parquet(f"{odd}/enriched_logs.parquet")
    maintenance.copy_enriched(spark, base, target)
    month = base.where(F.col("game_event_utc").isNotNull()).select(F.trunc(F.to_date("game_event_utc"), "month").alias("m")).first().m
    # Delete every date of one month through the gamer-or-date predicate.
    dates = [r.d for r in base.where(F.trunc(F.to_date("game_event_utc"), "month") == F.lit(month)).select(F.to_date("game_event_utc").alias("d")).distinct().collect()]
    for d in dates:
        maintenance.delete_where(spark, target, None, str(d))
    left = spark.read.parquet(target)
    assert left.where(F.col("event_month") == F.lit(month)).count() == 0
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{target}/event_month={month}")
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    nulls = base.where(F.col("gamer_name").isNull() & ~F.to_date("game_event_utc").isin(dates)).count()
    maintenance.delete_where(spark, target, "skyvault_rho", None)
    assert read_enriched(spark, target).where(F.col("gamer_name").isNull()).count() == nulls


def test_snapshot_is_independent(spark, sf001):
    backup = rows_of_spark(maintenance.table_snapshot(spark, sf001), ENRICHED_COLUMNS)
    original = rows_of_spark(spark.read.parquet(f"{sf001}/enriched_logs.parquet"), ENRICHED_COLUMNS)
    assert backup == original


def test_raw_load_once_per_file(spark, sf001):
    raw = loading.load_raw_logs(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/log_documents.parquet").where(
        F.col("file_name").startswith("kickoff/") | F.col("file_name").startswith("updated_feed/")
    )
    objects = lines.where(F.try_variant_get(F.try_parse_json("raw_log"), "$", "map<string,variant>").isNotNull())
    assert raw.count() == objects.count()
    assert raw.select("file_name", "file_row").distinct().count() == raw.count()


def test_insert_then_delete_leaves_raw_table_unchanged(spark, sf001):
    after = loading.insert_json_record(spark, sf001)
    work = work_dir(spark, "raw-before")
    loads.load_raw(spark, spark.read.parquet(f"{sf001}/log_documents.parquet"), f"{work}/raw", f"{work}/h", f"{work}/q", loading.RAW_FEEDS)
    before = loads.read_raw(spark, f"{work}/raw")
    cols = ["file_name", "file_row", "j"]
    assert rows_of_spark(after.withColumn("j", F.to_json("raw_log")), cols) == rows_of_spark(
        before.withColumn("j", F.to_json("raw_log")), cols
    )
    with pytest.raises(Exception):
        loading.insert_json_record(spark, sf001, record='{"user_login": "test gamer"')


def test_landing_load_is_idempotent_and_reload_resets(spark, sf001):
    after = loading.load_landing_with_lineage(spark, sf001)
    landing = spark.read.parquet(f"{sf001}/log_landing.parquet")
    docs = spark.read.parquet(f"{sf001}/log_documents.parquet").where(F.col("file_name").startswith("pipeline/"))
    known = landing.select("log_file_name").distinct()
    new_files = docs.join(known, docs.file_name == known.log_file_name, "left_anti")
    parsed = new_files.where(F.try_variant_get(F.try_parse_json("raw_log"), "$", "map<string,variant>").isNotNull())
    assert after.count() == landing.count() + parsed.count()
    assert after.select(*LANDING_COLUMNS).where(F.col("load_ltz").isNull()).count() == 0
    reloaded = loading.truncate_reload_landing(spark, sf001)
    all_parsed = docs.where(F.try_variant_get(F.try_parse_json("raw_log"), "$", "map<string,variant>").isNotNull())
    assert reloaded.count() == all_parsed.count()
    assert reloaded.select("load_ltz").distinct().count() == 1


def test_refresh_second_run_changes_nothing(spark, sf001):
    work = work_dir(spark, "refresh-test")
    landing, enriched = f"{work}/landing", f"{work}/enriched"
    loads.create_landing(spark, spark.read.parquet(f"{sf001}/log_landing.parquet"), landing)
    maintenance.copy_enriched(spark, spark.read.parquet(f"{sf001}/enriched_logs.parquet"), enriched)
    lines = spark.read.parquet(f"{sf001}/log_documents.parquet")
    ranges = spark.read.parquet(f"{sf001}/ip_ranges.parquet")
    first = loading.refresh(spark, lines, ranges, landing, enriched, f"{work}/q")
    n = read_enriched(spark, enriched).count()
    second = loading.refresh(spark, lines, ranges, landing, enriched, f"{work}/q")
    assert first is not None and second is None
    assert read_enriched(spark, enriched).count() == n


def test_kpi_tables_counts(spark, sf001):
    from logloom.operators import kpis

    enriched = spark.read.parquet(f"{sf001}/enriched_logs.parquet")
    counts = {r.kpi: r.row_count for r in maintenance.refresh_kpi_tables(spark, sf001).collect()}
    assert counts == {
        "engagement": kpis.kpi_engagement(enriched).count(),
        "time_spent": kpis.kpi_time_spent(enriched).count(),
        "geography": kpis.kpi_geography(enriched).count(),
        "peak_usage": kpis.kpi_peak_usage(enriched).count(),
    }


@pytest.mark.parametrize("null_safe", [False, True])
def test_broadcast_probe_and_shuffled_anti_join_agree(spark, odd, null_safe):
    source = maintenance._located(spark, odd)
    target = spark.read.parquet(f"{odd}/enriched_logs.parquet")
    probe = merge.unmatched_rows(source, target, null_safe=null_safe, key_bound=10)
    plain = merge.unmatched_rows(source, target, null_safe=null_safe, broadcast_keys=0)
    assert rows_of_spark(probe) == rows_of_spark(plain)
    assert "BroadcastExchange" in probe._jdf.queryExecution().executedPlan().toString()


def test_raw_load_after_unrecorded_write_does_not_reload(spark, sf001):
    work = work_dir(spark, "raw-history")
    raw, history, bad = f"{work}/raw", f"{work}/h", f"{work}/q"
    lines = spark.read.parquet(f"{sf001}/log_documents.parquet")
    first = loads.load_raw(spark, lines, raw, history, bad, loading.RAW_FEEDS)
    n = loads.read_raw(spark, raw).count()
    # Forget the history of that load, as if the run had stopped before writing it.
    spark.createDataFrame([], loads.LOADED_FILES_SCHEMA).write.mode("overwrite").partitionBy("load_id").parquet(history)
    assert first is not None
    assert loads.load_raw(spark, lines, raw, history, bad, loading.RAW_FEEDS) is None
    assert loads.read_raw(spark, raw).count() == n
    loads.truncate_raw(spark, raw, history)
    assert loads.read_raw(spark, raw).count() == 0
    assert loads.load_raw(spark, lines, raw, history, bad, loading.RAW_FEEDS) is not None
    assert loads.read_raw(spark, raw).count() == n


def test_probe_prunes_target_months(spark, sf001):
    from logloom.sources.tables import PARTITION_COLUMN, event_month

    work = work_dir(spark, "dpp")
    target = f"{work}/enriched"
    maintenance.copy_enriched(spark, spark.read.parquet(f"{sf001}/enriched_logs.parquet"), target)
    batch = read_enriched(spark, target).where(F.col("game_event_utc") < F.lit("2025-02-01").cast("timestamp_ntz")).limit(50)
    batch = batch.withColumn(PARTITION_COLUMN, event_month(batch))
    new = merge.unmatched_rows(
        batch, read_enriched(spark, target, with_month=True), key_bound=50, partition=PARTITION_COLUMN
    )
    assert new.count() == 0
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_strict_load_raises_before_writing(spark, sf001):
    work = work_dir(spark, "strict")
    lines = spark.read.parquet(f"{sf001}/log_documents.parquet")
    with pytest.raises(loads.MalformedLinesError):
        loads.load_landing(spark, lines, f"{work}/landing", f"{work}/q", on_bad="raise")
    from logloom.sources.tables import table_exists

    assert not table_exists(spark, f"{work}/landing")
    clean = lines.where(F.try_variant_get(F.try_parse_json("raw_log"), "$", "map<string,variant>").isNotNull())
    assert loads.load_landing(spark, clean, f"{work}/landing", f"{work}/q", on_bad="raise") is not None
