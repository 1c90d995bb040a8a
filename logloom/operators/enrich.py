"""Geolocate landing events and add local time, weekday and time-of-day label.

``enrich_logs`` is the core transformation of the pipeline.  It reads typed
event rows (the landing table's columns), keeps those with an event time and a
valid IPv4 address, finds the range holding the address through the bucketed
range join, converts the UTC event time to the wall time of the range's zone
and derives the weekday and label from that local time.  Events whose range
has no zone, or that fall in no range, are dropped; ``unlocated_events`` in
``operators.quality`` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.ip import ipv4_to_int
from logloom.functions.localtime import day_name, time_of_day_label, to_local_time
from logloom.operators.rangejoin import DEFAULT_BROADCAST_ROWS, range_join
from logloom.sources.tables import ENRICHED_COLUMNS

IP_INT = "_ip_int"

RANGE_COLUMNS = ["start_ip_int", "end_ip_int", "city", "region", "country", "timezone"]


def locatable_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.select(*RANGE_COLUMNS)


def with_ip_int(events: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    return events.withColumn(IP_INT, ipv4_to_int(ip_col))


def locate(
    events: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip_address",
    width: int | None = None,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each event with a valid address joined to every range containing it.

    Adds ``_ip_int`` and the range columns; invalid or NULL addresses and
    addresses in gaps give no row.
    """
    pts = with_ip_int(events, ip_col).where(F.col(IP_INT).isNotNull())
    return range_join(pts, locatable_ranges(ranges), IP_INT, "start_ip_int", "end_ip_int", width, broadcast_rows)


def enrich_logs(
    landing: DataFrame,
    ranges: DataFrame,
    clock: str = "local",
    width: int | None = None,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The eleven enriched columns for every locatable landing event.

    ``landing`` needs ``ip_address, user_login, user_event, datetime_iso8601``.
    ``clock='local'`` derives weekday and label from local time; ``'utc'``
    reproduces the earlier form that used the UTC time for both.
    """
    if clock not in ("local", "utc"):
        raise ValueError("clock must be 'local' or 'utc'")
    events = landing.select("ip_address", "user_login", "user_event", "datetime_iso8601").where(
        F.col("datetime_iso8601").isNotNull()
    )
    located = locate(events, ranges.where(F.col("timezone").isNotNull()), "ip_address", width, broadcast_rows)
    out = located.select(
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        "city",
        "region",
        "country",
        F.col("timezone").alias("gamer_ltz_name"),
        to_local_time("datetime_iso8601", "timezone").alias("game_event_ltz"),
    )
    label_clock = "game_event_ltz" if clock == "local" else "game_event_utc"
    return out.withColumn("dow_name", day_name(label_clock)).withColumn(
        "tod_name", time_of_day_label(F.hour(label_clock))
    ).select(*ENRICHED_COLUMNS)


def join_time_of_day(df: DataFrame, ts_col: str, lookup: DataFrame) -> DataFrame:
    """Add ``tod_name`` by joining a 24-row ``hour, tod_name`` lookup on the hour of ``ts_col``.

    The lookup-table form of ``time_of_day_label``; the lookup is a fixed
    24-row table, so it is broadcast.  Rows with a NULL time get no label row
    and are dropped, as in an inner join.
    """
    lu = F.broadcast(lookup.select(F.col("hour").cast("int").alias("_tod_hour"), "tod_name"))
    return df.join(lu, F.hour(F.col(ts_col)) == lu["_tod_hour"], "inner").drop("_tod_hour")
