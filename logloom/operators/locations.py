"""Places for events that carry no address, taken from the same gamer's located events.

Each event gets the place of the gamer's located event that is nearest in time,
before or after.  A very active gamer is spread over tasks by day: the nearest
neighbours are sought within the day first, and a small table with one row per
gamer and day brings in the last place before it and the first one after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.localtime import day_name, time_of_day_label, to_local_time

PLACE_ORDER = ["gamer_ltz_name", "country", "region", "city"]


def _evidence(enriched: DataFrame) -> DataFrame:
    """One place per gamer and time: the smallest, with nulls last."""
    order = F.struct(*[part for name in PLACE_ORDER for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    known = enriched.where("gamer_name is not null and game_event_utc is not null")
    places = known.groupBy("gamer_name", F.col("game_event_utc").alias("utc")).agg(F.min(order).alias("place"))
    return places.select("gamer_name", "utc", F.to_date("utc").alias("day"), F.struct("utc", "place").alias("evidence"))


def _nearest(time: Column, before: Column, after: Column) -> Column:
    """The evidence closer to ``time``; the earlier one where both are equally far."""
    earlier = after.isNull() | (time - before["utc"] <= after["utc"] - time)
    return F.when(before.isNotNull() & earlier, before).otherwise(after)


def infer_locations(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """``events`` with the place, zone and local time of the gamer's nearest event in ``enriched``.

    ``events`` needs ``gamer_name`` and ``game_event_utc``; rows where one is
    null, and gamers without a located event, give no row.  Adds ``city``,
    ``region``, ``country``, ``gamer_ltz_name``, ``game_event_ltz``,
    ``dow_name``, ``tod_name`` and ``evidence_utc``, the time of the event that
    the place comes from.
    """
    evidence = _evidence(enriched)
    asked = events.where("gamer_name is not null and game_event_utc is not null")
    asked = asked.select("gamer_name", F.col("game_event_utc").alias("utc"), F.to_date("game_event_utc").alias("day"), F.struct("*").alias("event"))

    both = evidence.unionByName(asked, allowMissingColumns=True)
    day = Window.partitionBy("gamer_name", "day")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    # Evidence of the very time of an event comes first in either direction.
    within = both.withColumns(
        {
            "before": F.last("evidence", ignorenulls=True).over(day.orderBy("utc", F.col("event").isNotNull()).rowsBetween(*so_far)),
            "after": F.last("evidence", ignorenulls=True).over(day.orderBy(F.desc("utc"), F.col("event").isNotNull()).rowsBetween(*so_far)),
        }
    ).where("event is not null")

    days = both.groupBy("gamer_name", "day").agg(F.min("evidence").alias("first"), F.max("evidence").alias("last"))
    gamer, others = Window.partitionBy("gamer_name"), (Window.unboundedPreceding, -1)
    around = days.select(
        "gamer_name",
        "day",
        F.last("last", ignorenulls=True).over(gamer.orderBy("day").rowsBetween(*others)).alias("day_before"),
        F.last("first", ignorenulls=True).over(gamer.orderBy(F.desc("day")).rowsBetween(*others)).alias("day_after"),
    )
    joined = within.join(around, ["gamer_name", "day"])
    nearest = _nearest(F.col("utc"), F.coalesce("before", "day_before"), F.coalesce("after", "day_after"))
    located = joined.select("event", nearest.alias("evidence")).where("evidence is not null")
    local = located.select(
        "event.*",
        *[F.col(f"evidence.place.{name}").alias(name) for name in ("city", "region", "country", "gamer_ltz_name")],
        to_local_time("event.game_event_utc", "evidence.place.gamer_ltz_name").alias("game_event_ltz"),
        F.col("evidence.utc").alias("evidence_utc"),
    )
    labels = {"dow_name": day_name("game_event_ltz"), "tod_name": time_of_day_label(F.hour("game_event_ltz"))}
    return local.withColumns(labels)
