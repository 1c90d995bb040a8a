
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators.enrich import enrich_logs
from logloom.operators.rangejoin import fitting_width, range_join, range_join_unbucketed
from logloom.operators.sessions import session_lengths
from logloom.plans import enrichment
from tests.oracle import assert_same, duck

RANGES = [
    ("192.0.2.0", "192.0.2.127", 3221225984, 3221226111, 3221225472, "c1", "r1", "US", "America/Denver"),
    ("198.51.100.0", "198.51.100.255", 3325256704, 3325256959, 3325231104, "c2", "r2", "NP", "Asia/Kathmandu"),
    ("203.0.113.0", "203.0.113.255", 3405803776, 3405804031, 3405774848, "c3", "r3", "XX", None),
    ("10.0.255.0", "10.1.0.255", 167837440, 167837951, 167772160, "c4", "r4", "JP", "Asia/Tokyo"),
]
RANGE_SCHEMA = (
    "start_ip string, end_ip string, start_ip_int long, end_ip_int long, join_key long, "
    "city string, region string, country string, timezone string"
)
# Made-up gamers and events covering range ends, odd offsets, clock changes and bad addresses.
EVENTS = [
    ("ana_nova", "login", "2024-01-07 02:30:59", "192.0.2.0"),
    ("ana_nova", "logout", "2024-01-07 02:31:00", "192.0.2.127"),
    ("Nova_bo", "login", "2024-01-06 18:15:00", "198.51.100.9"),
    ("cy", "login", "2024-03-10 08:50:00", "192.0.2.5"),
    ("cy", "logout", "2024-03-10 09:10:00", "192.0.2.5"),
    ("di", "login", "2024-11-03 07:50:00", "192.0.2.6"),
    ("di", "logout", "2024-11-03 08:10:00", "192.0.2.6"),
    ("ed", "login", "2024-01-01 00:00:00", "10.1.0.7"),
    ("fi", "login", "2024-01-05 10:00:00", "192.0.2.128"),
    ("gu", "login", "2024-01-05 10:00:00", "203.0.113.1"),
    ("ha", "login", "2024-01-05 10:00:00", None),
    ("io", "login", "2024-01-05 10:00:00", "192.0.1.256"),
    ("jo", "login", "2024-01-05 10:00:00", "2001:db8::1"),
]
# gamer, local time, weekday, label, session minutes
EXPECTED = {
    ("ana_nova", "login"): ("2024-01-06 19:30:59", "Sat", "Early evening", 1),
    ("ana_nova", "logout"): ("2024-01-06 19:31:00", "Sat", "Early evening", 0),
    ("Nova_bo", "login"): ("2024-01-07 00:00:00", "Sun", "Late at night", 0),
    ("cy", "login"): ("2024-03-10 01:50:00", "Sun", "Late at night", 80),
    ("cy", "logout"): ("2024-03-10 03:10:00", "Sun", "Toward morning", 0),
    ("di", "login"): ("2024-11-03 01:50:00", "Sun", "Late at night", 0),
    ("di", "logout"): ("2024-11-03 01:10:00", "Sun", "Late at night", 40),
    ("ed", "login"): ("2024-01-01 09:00:00", "Mon", "Mid-morning", 0),
}


def _edge_tables(spark):
    ranges = spark.createDataFrame(RANGES, RANGE_SCHEMA)
    landing = spark.createDataFrame(EVENTS, "user_login string, user_event string, t string, ip_address string")
    landing = landing.select(
        "user_login", "user_event", F.col("t").cast("timestamp_ntz").alias("datetime_iso8601"), "ip_address"
    )
    return landing, ranges


def test_edge_events_enrich_and_sessions(spark):
    landing, ranges = _edge_tables(spark)
    for zone in ("UTC", "America/Denver"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        for width in (256, 65536):
            out = enrich_logs(landing, ranges, width=width)
            rows = {(r.gamer_name, r.game_event_name): r for r in out.collect()}
            assert set(rows) == set(EXPECTED)
            for key, (ltz, dow, tod, _) in EXPECTED.items():
                r = rows[key]
                assert (str(r.game_event_ltz), r.dow_name, r.tod_name) == (ltz, dow, tod)
            sessions = session_lengths(out)
            got = {(r.gamer_name, str(r.login)): r.game_session_length for r in sessions.collect()}
            want = {(g, v[0]): v[3] for (g, _), v in EXPECTED.items()}
            assert got == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**20), st.integers(0, 70000)), min_size=1, max_size=8),
    st.lists(st.integers(0, 2**20 + 70000), min_size=1, max_size=30),
    st.sampled_from([16, 256, 65536]),
)
def test_bucketed_range_join_equals_theta_join(spark, ranges, points, width):
    r = spark.createDataFrame([(i, lo, lo + span) for i, (lo, span) in enumerate(ranges)], "rid int, lo long, hi long")
    p = spark.createDataFrame([(i, v) for i, v in enumerate(points)], "pid int, v long")
    fast = {(x.pid, x.rid) for x in range_join(p, r, "v", "lo", "hi", width).collect()}
    slow = {(x.pid, x.rid) for x in range_join_unbucketed(p, r, "v", "lo", "hi").collect()}
    assert fast == slow


def test_enrich_matches_duckdb(spark, sf001, odd):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        for d in (sf001, odd):
            con = duck(d)
            assert_same(enrichment.enrich_logs(spark, d), con, enrichment.ENRICH_LOGS_SQL)
            assert_same(enrichment.enrich_logs_utc(spark, d), con, enrichment.ENRICH_LOGS_UTC_SQL)
            assert_same(enrichment.locate_events(spark, d), con, enrichment.LOCATE_EVENTS_SQL)
            assert_same(enrichment.parse_ips(spark, d), con, enrichment.PARSE_IPS_SQL)
            assert_same(enrichment.unlocated_events(spark, d), con, enrichment.UNLOCATED_EVENTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unlocated_plus_located_sources_cover_landing(spark, odd):
    from logloom.operators.enrich import locate

    landing = spark.read.parquet(f"{odd}/log_landing.parquet")
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    dropped = enrichment.unlocated_events(spark, odd).count()
    kept = (
        locate(landing.where(F.col("datetime_iso8601").isNotNull()), ranges.where(F.col("timezone").isNotNull()))
        .select("log_file_name", "log_file_row_id")
        .distinct()
        .count()
    )
    assert dropped + kept == landing.count()


def test_ip_lookup_ends_inclusive(spark, sf001):
    ranges = spark.read.parquet(f"{sf001}/ip_ranges.parquet").orderBy("start_ip_int").limit(3).collect()
    r = ranges[1]
    from logloom.operators.quality import lookup_ip

    table = spark.read.parquet(f"{sf001}/ip_ranges.parquet")
    assert [x.start_ip_int for x in lookup_ip(table, r.start_ip).collect()] == [r.start_ip_int]
    assert [x.start_ip_int for x in lookup_ip(table, r.end_ip).collect()] == [r.start_ip_int]
    past = r.end_ip_int + 1
    past_text = ".".join(str((past >> s) & 255) for s in (24, 16, 8, 0))
    holders = lookup_ip(table, past_text).collect()
    assert all(x.start_ip_int <= past <= x.end_ip_int for x in holders)
    assert lookup_ip(table, "not an address").count() == 0


def test_validate_ip_ranges_finds_each_problem(spark):
    rows = [
        ("0.0.0.10", "0.0.0.20", 10, 20, 0, "UTC"),
        ("0.0.0.15", "0.0.0.30", 15, 30, 0, "UTC"),
        ("0.0.0.50", "0.0.0.40", 50, 40, 0, "UTC"),
        ("0.0.0.60", "0.0.0.70", 60, 70, 0, None),
        ("0.0.0.80", "0.0.0.90", 80, 90, 0, "Mars/Olympus"),
        ("0.0.0.99", "0.0.0.100", 100, 110, 0, "UTC"),
        ("0.0.1.0", "0.0.1.10", 256, 266, 7, "UTC"),
        ("0.0.255.0", "0.1.0.5", 65280, 65541, 0, "UTC"),
    ]
    df = spark.createDataFrame(rows, "start_ip string, end_ip string, start_ip_int long, end_ip_int long, join_key long, timezone string")
    got = {(r.start_ip_int, r.problem) for r in enrichment.quality.validate_ip_ranges(spark, df).collect()}
    assert got == {
        (10, "overlap"),
        (15, "overlap"),
        (50, "inverted"),
        (60, "null_timezone"),
        (80, "bad_timezone"),
        (100, "text_mismatch"),
        (256, "join_key_mismatch"),
        (65280, "spans_buckets"),
    }


def test_arrival_lag_matches_duckdb(spark, odd):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same(enrichment.arrival_lag(spark, odd), duck(odd), enrichment.ARRIVAL_LAG_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_buckets_fit_the_ranges(spark):
    """However narrow the ranges are, a point shares its bucket with few of them."""
    ranges = spark.range(0, 65536, 16).selectExpr("id AS rid", "id AS lo", "id + 15 AS hi")
    points = spark.range(0, 65536, 1000).selectExpr("id AS v")
    assert fitting_width(ranges, "lo", "hi") == 16
    found = range_join(points, ranges, "v", "lo", "hi").collect()
    assert sorted((r.v, r.rid) for r in found) == [(v, v - v % 16) for v in range(0, 65536, 1000)]
    assert fitting_width(ranges.limit(0), "lo", "hi") == 65536
