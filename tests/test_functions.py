import datetime as dt

from pyspark.sql import functions as F

from logloom.functions import (
    day_name,
    ip_bucket,
    ipv4_to_int,
    is_ipv4,
    minutes_crossed,
    parse_event_time,
    time_of_day_label,
    time_of_day_lookup,
    to_local_time,
)
from logloom.functions.ip import int_to_ipv4


def test_ipv4_validity_and_value(spark):
    cases = [
        ("192.0.2.0", True, 3221225984),
        ("255.255.255.255", True, 4294967295),
        ("0.0.0.0", True, 0),
        ("010.001.002.003", True, 167838211),
        ("192.0.1.256", False, None),
        ("2001:db8::1", False, None),
        ("", False, None),
        (" 1.2.3.4", False, None),
        ("1.2.3.4\n", False, None),
        ("1.2.3", False, None),
        ("1.2.3.4.5", False, None),
        ("1..2.3", False, None),
        ("99999999999999999999.1.1.1", False, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ip string")
    got = df.select("ip", is_ipv4("ip").alias("v"), ipv4_to_int("ip").alias("n")).collect()
    assert [(r.ip, r.v, r.n) for r in got] == cases


def test_bucket_and_text_round_trip(spark):
    df = spark.createDataFrame([(3221225984,), (167837951,), (0,)], "n long")
    got = df.select(ip_bucket("n").alias("b"), int_to_ipv4("n").alias("t")).collect()
    assert [(r.b, r.t) for r in got] == [(3221225472, "192.0.2.0"), (167837696, "10.1.0.255"), (0, "0.0.0.0")]


def test_event_time_forms(spark):
    cases = [
        ("2025-01-14 13:52:16.123", dt.datetime(2025, 1, 14, 13, 52, 16, 123000)),
        ("2025-01-14 13:52:16", dt.datetime(2025, 1, 14, 13, 52, 16)),
        ("2025-01-14T13:52:16Z", dt.datetime(2025, 1, 14, 13, 52, 16)),
        ("2025-01-14T13:52:16.5Z", dt.datetime(2025, 1, 14, 13, 52, 16, 500000)),
        ("2025-02-30 07:13:59.812", None),
        ("2025-01-14", None),
        ("2025-01-14T13:52:16", None),
        ("14/01/2025 13:52", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [c[1] for c in cases]


def test_local_time_labels_and_minutes_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        rows = [
            ("2024-01-07 02:30:59", "America/Denver", "2024-01-06 19:30:59", "Sat", "Early evening"),
            ("2024-01-06 18:15:00", "Asia/Kathmandu", "2024-01-07 00:00:00", "Sun", "Late at night"),
            ("2024-03-10 08:50:00", "America/Denver", "2024-03-10 01:50:00", "Sun", "Late at night"),
            ("2024-03-10 09:10:00", "America/Denver", "2024-03-10 03:10:00", "Sun", "Toward morning"),
            ("2024-11-03 08:10:00", "America/Denver", "2024-11-03 01:10:00", "Sun", "Late at night"),
        ]
        df = spark.createDataFrame(rows, "utc string, zone string, local string, dow string, tod string")
        df = df.select(F.col("utc").cast("timestamp_ntz").alias("utc"), "zone", "local", "dow", "tod")
        got = df.select(
            to_local_time("utc", "zone").cast("string").alias("l"),
            day_name(to_local_time("utc", "zone")).alias("d"),
            time_of_day_label(F.hour(to_local_time("utc", "zone"))).alias("t"),
            "local",
            "dow",
            "tod",
        ).collect()
        for r in got:
            assert (r.l, r.d, r.t) == (r.local, r.dow, r.tod)
        m = spark.createDataFrame(
            [("2024-01-06 19:30:59", "2024-01-06 19:31:00", 1), ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80)],
            "a string, b string, want long",
        ).select(minutes_crossed(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m"), "want")
        assert all(r.m == r.want for r in m.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookup_has_24_hours_and_10_labels(spark):
    lu = time_of_day_lookup(spark)
    assert lu.count() == 24
    grouped = {r.tod_name: r.hours for r in lu.groupBy("tod_name").agg(F.sort_array(F.collect_list("hour")).alias("hours")).collect()}
    assert len(grouped) == 10
    assert grouped["Early evening"] == [19, 20]
    assert grouped["Late at night"] == [0, 1, 2]


def test_label_join_and_hour_listing_agree_with_expression(spark):
    from logloom.operators.enrich import join_time_of_day
    from logloom.operators.kpis import group_listagg

    lu = time_of_day_lookup(spark)
    listed = {r.tod_name: r.hour_list for r in group_listagg(lu, ["tod_name"], "hour").collect()}
    assert listed["Late evening"] == "21,22,23"
    assert listed["Mid-morning"] == "9,10"
    hours = spark.range(24).select(F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.lit(1), F.col("id").cast("int"), F.lit(0), F.lit(0)).alias("ts"))
    joined = join_time_of_day(hours, "ts", lu).select("ts", "tod_name")
    expr = hours.select("ts", time_of_day_label(F.hour("ts")).alias("tod_name"))
    assert sorted(joined.collect()) == sorted(expr.collect())
