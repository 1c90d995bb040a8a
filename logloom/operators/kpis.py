"""Dashboard KPIs over the enriched table: engagement, time spent, geography
and peak usage, plus a daily series, fast approximate counts and an hourly
load forecast.

All are grouped aggregations; Spark computes them with partial (map-side)
aggregation, so a very active gamer or a busy country adds rows to a partial
aggregate instead of to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.localtime import day_name, time_of_day_label
from logloom.operators.enrich import join_time_of_day
from logloom.operators.sessions import login_sessions


def _is_login():
    return F.col("game_event_name") == F.lit("login")


def kpi_engagement(enriched: DataFrame) -> DataFrame:
    """Per non-NULL gamer: events, logins, active local days, first and last UTC event."""
    return (
        enriched.where(F.col("gamer_name").isNotNull())
        .groupBy("gamer_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is_login()).cast("long").alias("logins"),
            F.count_distinct(F.to_date("game_event_ltz")).alias("active_days"),
            F.min("game_event_utc").alias("first_event_utc"),
            F.max("game_event_utc").alias("last_event_utc"),
        )
    )


def _session_stats(sessions: DataFrame, keys: list[str], with_gamers: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("sessions")]
    if with_gamers:
        aggs.append(F.count_distinct("gamer_name").alias("gamers"))
    aggs += [F.sum("minutes").cast("long").alias("total_minutes"), F.max("minutes").cast("long").alias("max_minutes")]
    out = sessions.groupBy(*keys).agg(*aggs)
    out = out.withColumn("avg_minutes", F.col("total_minutes") / F.col("sessions"))
    cols = [*keys, "sessions"] + (["gamers"] if with_gamers else []) + ["total_minutes", "avg_minutes", "max_minutes"]
    return out.select(*cols)


def kpi_time_spent(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """Per gamer: count, total, mean and longest of login-started UTC sessions."""
    return _session_stats(login_sessions(enriched, granularity=granularity), ["gamer_name"], False)


def kpi_time_spent_by(enriched: DataFrame, by: list[str], granularity: str = "day") -> DataFrame:
    """Time spent grouped by columns of the login row (e.g. its country), with gamer counts."""
    return _session_stats(login_sessions(enriched, extra=by, granularity=granularity), by, True)


def kpi_time_spent_by_label(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """Time spent grouped by the local time-of-day label of the login (recomputed from local time).

    Shows at which time of day long sessions start.
    """
    labelled = enriched.withColumn("login_tod_name", time_of_day_label(F.hour("game_event_ltz")))
    return _session_stats(login_sessions(labelled, extra=["login_tod_name"], granularity=granularity), ["login_tod_name"], True)


def kpi_geography(enriched: DataFrame) -> DataFrame:
    """Events, gamers and share of all events per (country, region, city)."""
    grouped = enriched.groupBy("country", "region", "city").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("gamer_name").alias("gamers")
    )
    total = F.sum("events").over(Window.partitionBy())
    return grouped.withColumn("share_of_events", F.col("events") / total)


def kpi_peak_usage(enriched: DataFrame, clock: str = "local") -> DataFrame:
    """Events and active gamers per weekday and hour of the local or UTC clock.

    Weekday and hour are recomputed from the timestamp rather than taken from
    the stored labels.  The local form also carries the hour's label.
    """
    ts = {"local": "game_event_ltz", "utc": "game_event_utc"}[clock]
    out = (
        enriched.where(F.col(ts).isNotNull())
        .groupBy(day_name(ts).alias("dow_name"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("gamer_name").alias("gamers"))
    )
    if clock == "local":
        return out.select("dow_name", "hour", time_of_day_label("hour").alias("tod_name"), "events", "gamers")
    return out


def daily_active_gamers(enriched: DataFrame) -> DataFrame:
    """Per UTC calendar date: distinct gamers, events and logins."""
    return (
        enriched.where(F.col("game_event_utc").isNotNull())
        .groupBy(F.to_date("game_event_utc").alias("event_date"))
        .agg(
            F.count_distinct("gamer_name").alias("gamers"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is_login()).cast("long").alias("logins"),
        )
    )


def approx_distinct_gamers_by_country(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct gamers per country, exact event counts.

    The sketch has a fixed size per group, so this stays cheap when exact
    distinct counting would need a shuffle of every (country, gamer) pair.
    """
    return enriched.groupBy("country").agg(
        F.approx_count_distinct("gamer_name", rsd).cast("double").alias("gamers_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_session_quantiles(enriched: DataFrame, accuracy: int = 10000, granularity: str = "day") -> DataFrame:
    """Approximate median, 90th and 99th percentile of UTC session minutes per login country."""
    s = login_sessions(enriched, extra=["country"], granularity=granularity)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("country").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "country",
        "sessions",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def hourly_load_forecast(enriched: DataFrame, weeks: int = 4, clock: str = "utc") -> DataFrame:
    """Expected events for each hour of the week after the latest event.

    Events are counted per clock hour.  For each hour of the week (weekday and
    hour) the forecast is the mean count of that slot over the last ``weeks``
    complete weeks before the latest event, with hours without events counted
    as zero; ``peak_rank`` orders the 168 slots from busiest to quietest, the
    figure capacity planning needs.  The weeks of history used are listed with
    the forecast, so a reader can judge how much data backs it.
    """
    ts = {"local": "game_event_ltz", "utc": "game_event_utc"}[clock]
    t = F.col(ts)
    # Built from its parts: date_trunc would reinterpret the wall time in the session zone.
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    hours = enriched.where(t.isNotNull()).select(hour_start.alias("hour_start"))
    latest = hours.agg(F.max("hour_start").alias("latest"))
    # One row, so every task can drop hours before the history window by itself.
    in_window = F.col("hour_start") > F.col("latest") - F.make_dt_interval(hours=F.lit(weeks * 168))
    counts = hours.join(F.broadcast(latest), in_window, "left_semi").groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"))
    # History window: the ``weeks`` x 168 hours ending with the latest hour.
    slots = latest.select(
        F.explode(F.sequence(F.lit(0), F.lit(weeks * 168 - 1))).alias("k"), "latest"
    ).select((F.col("latest") - F.make_dt_interval(hours=F.col("k"))).alias("hour_start"), "latest")
    history = slots.join(counts, "hour_start", "left").fillna(0, ["events"])
    by_slot = history.groupBy(day_name("hour_start").alias("dow_name"), F.hour("hour_start").alias("hour")).agg(
        F.avg("events").alias("expected_events"),
        F.max("events").cast("long").alias("max_events"),
        F.max("latest").alias("latest"),
    )
    # The next occurrence of each slot after the latest hour.
    ahead = latest.select(F.explode(F.sequence(F.lit(1), F.lit(168))).alias("k"), "latest").select(
        (F.col("latest") + F.make_dt_interval(hours=F.col("k"))).alias("forecast_hour")
    )
    ahead = ahead.select("forecast_hour", day_name("forecast_hour").alias("dow_name"), F.hour("forecast_hour").alias("hour"))
    out = ahead.join(by_slot, ["dow_name", "hour"]).select(
        "forecast_hour", "dow_name", "hour", "expected_events", "max_events", F.lit(weeks).alias("history_weeks")
    )
    return out.withColumn(
        "peak_rank", F.rank().over(Window.orderBy(F.col("expected_events").desc(), "forecast_hour")).cast("long")
    )


def roaming_gamers(enriched: DataFrame) -> DataFrame:
    """Gamers whose events were located in more than one country.

    A headset that moves between countries (travel, VPN exits, shared
    accounts) shifts local-time KPIs; this lists such gamers with their
    countries (sorted, a bounded set per gamer) and event counts.
    """
    per_country = (
        enriched.where(F.col("gamer_name").isNotNull() & F.col("country").isNotNull())
        .groupBy("gamer_name", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_country.groupBy("gamer_name")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.sort_array(F.collect_list("country")).alias("country_list"),
            F.sum("n").cast("long").alias("events"),
            F.max("n").cast("long").alias("events_in_main_country"),
        )
        .where(F.col("countries") > 1)
    )


def group_listagg(df: DataFrame, keys: list[str], column: str, sep: str = ",") -> DataFrame:
    """Per group, the values of ``column`` joined by ``sep`` in ascending order.

    Used to list the hours behind each time-of-day label; the list grows with
    the group, so use it on grouped dimensions, not on event tables.
    """
    return df.groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list(F.col(column))).cast("array<string>"), sep).alias(f"{column}_list")
    )


def label_hours(lookup: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per time-of-day label of ``lookup`` (``hour, tod_name``): its hours as a text and the events in them.

    Events count by their stored local time, not by their stored label.
    """
    hours = group_listagg(lookup, ["tod_name"], "hour").withColumnRenamed("hour_list", "hours")
    events = join_time_of_day(enriched.select("game_event_ltz"), "game_event_ltz", lookup).groupBy("tod_name").agg(F.count("*").alias("events"))
    return hours.join(events, "tod_name", "left").select("tod_name", "hours", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def _hour_floor(ts):
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def concurrent_sessions(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """Login-started UTC sessions open in each hour, from the first to the last session hour.

    A session covers every hour from the hour of its login to the hour of the
    event that ends it, both included.  Instead of expanding each session into
    its hours (a session can span months when the next event is late), each
    session adds +1 at its first hour and -1 after its last; a running sum over
    the calendar's hours (one row per hour, bounded by the time span, not by the
    data) gives the open sessions.  Hours without any open session are listed
    with 0.
    """
    s = login_sessions(enriched, granularity=granularity)
    one_hour = F.make_dt_interval(hours=F.lit(1))
    starts = s.select(_hour_floor("login_utc").alias("hour_start"), F.lit(1).alias("delta"))
    ends = s.select((_hour_floor("next_utc") + one_hour).alias("hour_start"), F.lit(-1).alias("delta"))
    deltas = starts.unionByName(ends).groupBy("hour_start").agg(F.sum("delta").cast("long").alias("delta"))
    span = deltas.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    # The last delta hour only closes sessions, so the listed hours stop just before it.
    hours = span.select(
        F.explode(F.sequence("lo", F.col("hi") - one_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    filled = hours.join(deltas, "hour_start", "left").fillna(0, ["delta"])
    open_now = F.sum("delta").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("hour_start", open_now.cast("long").alias("open_sessions"))


def retention_cohorts(enriched: DataFrame) -> DataFrame:
    """Of the gamers first seen in a UTC month, how many were active in that and each later month.

    Months in which nobody of a cohort was active are left out.  Rows without
    a gamer name or a time count for nobody.
    """
    month = F.trunc(F.to_date("game_event_utc"), "month")
    # One row per gamer, with as many months as the table spans at most.
    gamers = enriched.where("gamer_name is not null and game_event_utc is not null")
    gamers = gamers.groupBy("gamer_name").agg(F.collect_set(month).alias("months"))
    active = gamers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count("*").alias("active_gamers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_gamers")))
    counts = counts.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
    years, months = (part("month") - part("cohort_month") for part in (F.year, F.month))
    return counts.select(
        "cohort_month",
        (years * 12 + months).cast("int").alias("months_later"),
        "cohort_size",
        "active_gamers",
        (F.col("active_gamers") / F.col("cohort_size")).alias("retention"),
    )
