"""Local wall time, weekday, time-of-day label and minute arithmetic.

Every function works on ``timestamp_ntz`` wall-clock values, so results do not
depend on the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The hour-to-label table of the dashboards: (first hour, last hour, label),
# both hours inclusive, covering 0-23 once.
TIME_OF_DAY_LABELS = [
    (0, 2, "Late at night"),
    (3, 5, "Toward morning"),
    (6, 8, "Early morning"),
    (9, 10, "Mid-morning"),
    (11, 12, "Late morning"),
    (13, 14, "Early afternoon"),
    (15, 16, "Mid-afternoon"),
    (17, 18, "Late afternoon"),
    (19, 20, "Early evening"),
    (21, 23, "Late evening"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_time(utc_ts: Column | str, zone: Column | str) -> Column:
    """UTC wall time to the wall time of an IANA zone given per row."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(utc_ts))


def day_name(ts: Column | str) -> Column:
    """Three-letter weekday, 'Mon' .. 'Sun'."""
    return F.dayname(_col(ts))


def labels_by_hour() -> list[str]:
    """The label of each hour 0-23, in hour order."""
    labels = [""] * 24
    for first, last, label in TIME_OF_DAY_LABELS:
        for h in range(first, last + 1):
            labels[h] = label
    return labels


def time_of_day_label(hour: Column | str) -> Column:
    """Label of an hour 0-23: one lookup in a constant 24-element array.

    The hour expression is referenced once, so an expensive input (such as a
    per-row time-zone conversion) is evaluated once per row; no join is needed.
    """
    table = F.array(*[F.lit(label) for label in labels_by_hour()])
    return F.element_at(table, _col(hour) + 1)


def time_of_day_lookup(spark: SparkSession) -> DataFrame:
    """The 24-row ``hour, tod_name`` lookup table, for joins and listings."""
    rows = list(enumerate(labels_by_hour()))
    return spark.createDataFrame(rows, "hour int, tod_name string")


def minute_ordinal(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock value, as a long."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 1440
        + F.hour(ts).cast("long") * 60
        + F.minute(ts).cast("long")
    )


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1)."""
    return minute_ordinal(end) - minute_ordinal(start)


def wall_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (``timestamp_ntz``) value.

    For a UTC wall time this is the instant's epoch value; it is computed from
    the parts, so the session time zone plays no part.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + F.second(ts).cast("long") * 1_000_000
        + F.date_format(ts, "SSSSSS").cast("long")
    )


def utc_date(instant: Column | str) -> Column:
    """Calendar date in UTC of an instant (``timestamp``), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))
