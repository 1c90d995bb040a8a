"""Taking back faulty loads.  The log lines are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.plans import corrections
from logloom.plans.enrichment import ENRICH_LOGS_SQL
from logloom.sources import loading
from logloom.sources.tables import ENRICHED_COLUMNS, copy_enriched, read_enriched, read_landing, read_table, work_dir
from tests.oracle import assert_same, duck, rows_of_spark

SAME_EVENT = "{0}.gamer_name IS NOT DISTINCT FROM {1}.user_login AND {0}.game_event_utc IS NOT DISTINCT FROM {1}.datetime_iso8601 AND {0}.game_event_name IS NOT DISTINCT FROM {1}.user_event"
WITHDRAWN_SQL = f"""
WITH w AS (SELECT * FROM all_landed WHERE load_ltz >= '2025-10-01' AND load_ltz < '2025-11-01')
SELECT * FROM enriched_logs e WHERE NOT EXISTS (SELECT 1 FROM w WHERE {SAME_EVENT.format('e', 'w')})
UNION ALL BY NAME
SELECT * FROM ({ENRICH_LOGS_SQL}) n WHERE EXISTS (SELECT 1 FROM w WHERE {SAME_EVENT.format('n', 'w')})
  AND EXISTS (SELECT 1 FROM enriched_logs e WHERE e.gamer_name IS NOT DISTINCT FROM n.gamer_name
    AND e.game_event_utc IS NOT DISTINCT FROM n.game_event_utc AND e.game_event_name IS NOT DISTINCT FROM n.game_event_name)
"""


def test_withdrawn_loads_leave_no_event_behind(spark, odd, sf0001):
    for folder in (odd, sf0001):
        con = duck(folder)
        con.execute("CREATE TABLE all_landed AS SELECT * FROM log_landing")
        con.execute("CREATE OR REPLACE VIEW log_landing AS SELECT * FROM all_landed WHERE load_ltz < '2025-10-01' OR load_ltz >= '2025-11-01'")
        assert_same(corrections.withdraw_loads(spark, folder), con, WITHDRAWN_SQL, ENRICHED_COLUMNS)


def test_withdrawn_files_load_again(spark, odd):
    work = work_dir(spark, "withdraw-twice")
    landing, enriched, bad = f"{work}/landing", f"{work}/enriched", f"{work}/bad"
    line = '{"user_login": "ann", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "ip_address": "1.0.1.1"}'

    def load(*files):
        lines = spark.createDataFrame([(f"pipeline/{name}.json", 1, line) for name in files], "file_name string, file_row long, raw_log string")
        return loading.load_landing(spark, lines.withColumn("file_modified", F.lit("2025-01-02").cast("timestamp")), landing, bad)

    loading.create_landing(spark, read_table(spark, odd, "log_landing").limit(5), landing)
    copy_enriched(spark, read_table(spark, odd, "enriched_logs"), enriched)
    kept, events = rows_of_spark(read_landing(spark, landing)), rows_of_spark(read_enriched(spark, enriched))
    span = [dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=1), dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)]
    assert load("a", "b") and load("a", "b") is None
    for _ in range(2):
        corrections.withdraw(spark, *span, landing, enriched, read_table(spark, odd, "ip_ranges"))
        assert rows_of_spark(read_landing(spark, landing)) == kept and rows_of_spark(read_enriched(spark, enriched)) == events
    assert load("a") and load("a") is None
    assert load("a", "b") and read_landing(spark, landing).count() == 7
