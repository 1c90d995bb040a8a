"""Groups of gamers who share addresses: households, shared accounts, players with several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.ip import ipv4_to_int
from logloom.operators.components import components
from logloom.sources.scratch import Scratch

# A busy address, such as a campus or a mobile network, is dealt over this many join keys.
PARTS = 16


def linked_accounts(events: DataFrame) -> DataFrame:
    """Gamers connected by shared addresses, directly or through others.

    Takes the rows of ``events`` that have a ``gamer_name`` and a valid IPv4
    ``ip_address``, and returns one row per gamer: ``group_name`` (the smallest
    name in the group), ``group_size`` and ``shared_addresses`` (those of the
    gamer's addresses that another gamer has too).  A gamer without links is a
    group of one.

    Each gamer at an address is linked to the smallest name there, so an
    address costs as many links as it has gamers, not as many as it has pairs.
    """
    scratch = Scratch(events.sparkSession, "accounts")
    uses = events.select("gamer_name", ipv4_to_int("ip_address").alias("address")).where("gamer_name is not null and address is not null")
    uses = scratch.save(uses.distinct())
    shared = uses.groupBy("address").agg(F.min("gamer_name").alias("first_name"), F.count("*").alias("gamers")).where("gamers > 1")
    shared = shared.select("address", "first_name", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = uses.withColumn("part", F.pmod(F.xxhash64("gamer_name"), F.lit(PARTS)).cast("int"))
    links = scratch.save(dealt.join(shared, ["address", "part"]).select("gamer_name", "first_name"))

    groups = scratch.save(components(links.select(F.col("gamer_name").alias("a"), F.col("first_name").alias("b")), scratch))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    counts = links.groupBy("gamer_name").agg(F.count("*").alias("shared_addresses"))
    grouped = groups.join(sizes, "component").select(F.col("id").alias("gamer_name"), F.col("component").alias("group_name"), "group_size")
    gamers = uses.select("gamer_name").distinct().join(grouped, "gamer_name", "left").join(counts, "gamer_name", "left")
    return gamers.select(
        "gamer_name",
        F.coalesce("group_name", "gamer_name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("shared_addresses", F.lit(0)).cast("long").alias("shared_addresses"),
    )
