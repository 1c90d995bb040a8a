import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators.sessions import session_lengths
from logloom.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    (reports.session_lengths, reports.SESSION_LENGTHS_SQL),
    (reports.next_event, reports.NEXT_EVENT_SQL),
    (reports.kpi_engagement, reports.KPI_ENGAGEMENT_SQL),
    (reports.kpi_time_spent, reports.KPI_TIME_SPENT_SQL),
    (reports.kpi_time_spent_by_country, reports.KPI_TIME_SPENT_BY_COUNTRY_SQL),
    (reports.kpi_time_spent_by_region, reports.KPI_TIME_SPENT_BY_REGION_SQL),
    (reports.kpi_geography, reports.KPI_GEOGRAPHY_SQL),
    (reports.kpi_peak_usage, reports.KPI_PEAK_USAGE_SQL),
    (reports.kpi_peak_usage_utc, reports.KPI_PEAK_USAGE_UTC_SQL),
    (reports.daily_active_gamers, reports.DAILY_ACTIVE_GAMERS_SQL),
    (reports.gamer_name_like, reports.GAMER_NAME_LIKE_SQL),
    (reports.gamer_name_ilike, reports.GAMER_NAME_ILIKE_SQL),
    (reports.saturday_evening_count, reports.SATURDAY_EVENING_COUNT_SQL),
    (reports.duplicate_event_keys, reports.DUPLICATE_EVENT_KEYS_SQL),
    (reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, odd, fn, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        assert_same(fn(spark, odd), duck(odd), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("granularity", ["hour", "day", "month"])
def test_bucketed_lead_equals_plain_lead(spark, odd, granularity):
    enriched = spark.read.parquet(f"{odd}/enriched_logs.parquet")
    got = session_lengths(enriched, granularity)
    assert_same(got, duck(odd), reports.SESSION_LENGTHS_SQL)


def test_longest_sessions_order_and_positions(spark, odd):
    rows = reports.longest_sessions(spark, odd).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        return (
            -r.game_session_length,
            r.gamer_name is None,
            (r.gamer_name or "").encode("utf-8"),
            r.login is not None,
            r.login,
            r.logout is None,
            r.logout or r.login,
        )

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    assert len(rows) == spark.read.parquet(f"{odd}/enriched_logs.parquet").count()


def test_approximate_counts_within_five_percent(spark, sf001):
    enriched = spark.read.parquet(f"{sf001}/enriched_logs.parquet")
    exact = {r.country: r.n for r in enriched.groupBy("country").agg(F.count_distinct("gamer_name").alias("n")).collect()}
    for r in reports.approx_distinct_gamers_by_country(spark, sf001).collect():
        assert abs(r.gamers_estimate - exact[r.country]) <= 0.05 * exact[r.country]


def test_approximate_quantiles_close_to_exact(spark, sf001):
    import math

    con = duck(sf001)
    sessions = con.sql(reports._LOGIN_SESSIONS_SQL + " SELECT country, minutes FROM s").fetchall()
    by_country = {}
    for c, m in sessions:
        by_country.setdefault(c, []).append(m)
    for r in reports.approx_session_quantiles(spark, sf001).collect():
        values = sorted(by_country[r.country])
        assert r.sessions == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est - exact) <= max(1, 0.05 * abs(exact))


def test_forecast_covers_each_hour_of_next_week(spark, sf001):
    rows = reports.hourly_load_forecast(spark, sf001).collect()
    assert len(rows) == 168
    assert len({(r.dow_name, r.hour) for r in rows}) == 168
    latest = spark.read.parquet(f"{sf001}/enriched_logs.parquet").agg(F.max("game_event_utc")).first()[0]
    assert min(r.forecast_hour for r in rows) > latest
    assert all(r.expected_events >= 0 for r in rows)
    assert sorted(r.peak_rank for r in rows) == list(range(1, 169))


def test_weekday_filter_is_exact(spark, sf001):
    rows = reports.gamer_weekday_events(spark, sf001, "skyvault_rho", "Sat", "Early evening").collect()
    assert rows and all((r.gamer_name, r.dow_name, r.tod_name) == ("skyvault_rho", "Sat", "Early evening") for r in rows)


def test_roaming_gamers_matches_duckdb(spark, odd):
    df = reports.roaming_gamers(spark, odd)
    got = {(r.gamer_name, r.countries, tuple(r.country_list), r.events, r.events_in_main_country) for r in df.collect()}
    want = {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in duck(odd).sql(reports.ROAMING_GAMERS_SQL).fetchall()}
    assert got == want


def test_time_spent_by_label_totals_equal_per_gamer_totals(spark, odd):
    by_label = reports.kpi_time_spent_by_label(spark, odd).collect()
    per_gamer = reports.kpi_time_spent(spark, odd).collect()
    assert sum(r.sessions for r in by_label) == sum(r.sessions for r in per_gamer)
    assert sum(r.total_minutes for r in by_label) == sum(r.total_minutes for r in per_gamer)
    assert len(by_label) <= 10


def test_concurrent_sessions_match_brute_force(spark, sf001):
    assert_same(reports.concurrent_sessions(spark, sf001), duck(sf001), reports.CONCURRENT_SESSIONS_SQL)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.one_of(st.none(), st.integers(0, 5 * 86400)),
            st.sampled_from(["login", "logout", None]),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from(["hour", "day"]),
)
def test_bucketed_next_event_equals_plain_window(spark, events, granularity):
    import datetime as dt

    from pyspark.sql import Window

    from logloom.operators.sessions import next_event

    base = dt.datetime(2025, 3, 1)
    rows = [(g, None if t is None else base + dt.timedelta(seconds=t), n) for g, t, n in events]
    df = spark.createDataFrame(rows, "gamer_name string, game_event_utc timestamp_ntz, game_event_name string")
    w = Window.partitionBy("gamer_name").orderBy(F.col("game_event_utc").asc_nulls_first(), F.col("game_event_name").asc_nulls_first())
    plain = df.select(
        "*", F.lead("game_event_utc").over(w).alias("next_event_utc"), F.lead("game_event_name").over(w).alias("next_event_name")
    )
    cols = ["gamer_name", "game_event_utc", "game_event_name", "next_event_utc", "next_event_name"]
    got = [tuple(r) for r in next_event(df, granularity).select(*cols).collect()]
    want = [tuple(r) for r in plain.select(*cols).collect()]

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_forecast_equals_brute_force_mean(spark, sf0001):
    import datetime as dt
    from collections import Counter

    times = [r.t for r in spark.read.parquet(f"{sf0001}/enriched_logs.parquet").select(F.col("game_event_utc").alias("t")).collect() if r.t]
    per_hour = Counter(t.replace(minute=0, second=0, microsecond=0) for t in times)
    latest = max(per_hour)
    history = [latest - dt.timedelta(hours=k) for k in range(4 * 168)]
    slots = {}
    for h in history:
        slots.setdefault((h.strftime("%a"), h.hour), []).append(per_hour.get(h, 0))
    want = {k: sum(v) / len(v) for k, v in slots.items()}
    got = {(r.dow_name, r.hour): r.expected_events for r in reports.hourly_load_forecast(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
