"""Corrections of stored enriched events: places after the location data changed, and spellings of names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.ip import SLASH16_WIDTH, ip_bucket, ipv4_to_int
from logloom.functions.localtime import day_name, time_of_day_label, to_local_time
from logloom.operators.ranges import normalise_ranges
from logloom.sources.tables import ENRICHED_COLUMNS, broadcast_if_small

# Location tables and lists of names up to this many rows are broadcast.
BROADCAST_ROWS = 2_000_000


def _differ(old: list[str], new: list[str]):
    return reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(b)) for a, b in zip(old, new)])


def relocate(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """``events`` with the place, zone, local time and labels that their addresses have in ``ranges``.

    Of several ranges that hold an address, the one with the greatest start
    counts; ranges without a zone do not count.  Rows without a valid address
    or a range stay as they are.  Adds ``relocated`` (the place or zone
    changed) and ``changed`` (any column did); other columns are kept.
    """
    known = normalise_ranges(ranges.where("timezone is not null"))
    known = broadcast_if_small(known.select("join_key", "start_ip_int", "end_ip_int", F.struct("city", "region", "country", "timezone").alias("_new")), BROADCAST_ROWS)
    address = events.withColumn("_address", ipv4_to_int("ip_address"))
    here = (ip_bucket("_address", SLASH16_WIDTH) == F.col("join_key")) & F.col("_address").between(F.col("start_ip_int"), F.col("end_ip_int"))
    found = address.join(known, here, "left").drop("join_key", "start_ip_int", "end_ip_int", "_address")
    place = {"city": "city", "region": "region", "country": "country", "gamer_ltz_name": "timezone"}
    found = found.withColumns({f"_{name}": F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col(f"_new.{new}")) for name, new in place.items()})

    def if_found(name: str, value):
        return F.when(F.col("_new").isNull(), F.col(name)).otherwise(value)

    found = found.withColumn("_game_event_ltz", if_found("game_event_ltz", to_local_time("game_event_utc", "_gamer_ltz_name")))
    found = found.withColumn("_dow_name", if_found("dow_name", day_name("_game_event_ltz")))
    found = found.withColumn("_tod_name", if_found("tod_name", time_of_day_label(F.hour("_game_event_ltz"))))
    times = ["game_event_ltz", "dow_name", "tod_name"]
    new = {name: F.col(f"_{name}") for name in [*place, *times]}
    relocated = _differ(list(place), [f"_{name}" for name in place])
    changed = _differ(list(new), [f"_{name}" for name in new])
    return found.select(*[new.get(name, F.col(name)).alias(name) for name in events.columns], relocated.alias("relocated"), changed.alias("changed"))


def canonical_names(events: DataFrame) -> DataFrame:
    """(gamer_name, canonical) for each name that has a more usual spelling.

    Names are spellings of one another if they differ only in case and outer
    spaces.  The most frequent spelling is canonical; of equally frequent ones,
    the smallest.
    """
    counts = events.where("gamer_name is not null").groupBy("gamer_name").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("folded", F.upper(F.trim("gamer_name")))
    best = counts.groupBy("folded").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "gamer_name")).alias("best"))
    names = counts.join(best, "folded").select("gamer_name", F.col("best.gamer_name").alias("canonical"))
    return names.where("gamer_name <> canonical")


def unify_names(events: DataFrame) -> DataFrame:
    """``events`` under canonical names, with ``original_name`` and ``changed``; a null name stays null."""
    names = broadcast_if_small(canonical_names(events).withColumnRenamed("gamer_name", "original_name"), BROADCAST_ROWS)
    renamed = events.withColumnRenamed("gamer_name", "original_name").join(names, "original_name", "left")
    renamed = renamed.withColumns({"gamer_name": F.coalesce("canonical", "original_name"), "changed": F.col("canonical").isNotNull()})
    others = [name for name in events.columns if name not in ENRICHED_COLUMNS]
    return renamed.select(*ENRICHED_COLUMNS, *others, "original_name", "changed")
