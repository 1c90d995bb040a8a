"""A location dimension in which every address has at most one range, inside one /16 network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.ip import SLASH16_WIDTH, int_to_ipv4, ip_bucket

LAST_ADDRESS = 2**32 - 1
PLACE = ["city", "region", "country", "timezone"]


def normalise_ranges(ranges: DataFrame) -> DataFrame:
    """Non-overlapping ranges that cover the same addresses as ``ranges``.

    Where ranges overlap, the one with the greatest start wins, then the one
    with the smallest end.  Inverted ranges and those outside the IPv4
    addresses are left out.  Each row is a longest run of addresses of one
    source range within a /16 network, so an address finds its row by a plain
    join on ``join_key`` and a comparison with both ends.

    Every network is worked on by itself: the winner is found at each address
    where a range starts or has ended, and equal neighbours are joined.
    """
    valid = ranges.where(F.col("start_ip_int").between(0, F.col("end_ip_int")) & (F.col("end_ip_int") <= LAST_ADDRESS))
    sources = valid.groupBy(F.col("start_ip_int").alias("start"), F.col("end_ip_int").alias("end")).agg(F.min(F.struct(*PLACE)).alias("place"))
    networks = F.explode(F.sequence(ip_bucket("start"), ip_bucket("end"), F.lit(SLASH16_WIDTH).cast("long")))
    pieces = sources.select("*", networks.alias("join_key"))
    low, after = F.greatest("start", "join_key"), F.least("end", F.col("join_key") + SLASH16_WIDTH - 1) + 1
    pieces = pieces.select("join_key", low.alias("low"), after.alias("after"), F.struct(F.col("start"), (-F.col("end")).alias("end")).alias("rank"), "place")

    cuts = pieces.select("join_key", F.explode(F.array("low", "after")).alias("first")).distinct()
    network = Window.partitionBy("join_key").orderBy("first")
    cuts = cuts.withColumn("next", F.lead("first").over(network)).where("next is not null")
    # Only cuts and ranges of the same network meet.
    covered = cuts.join(pieces, "join_key").where("first >= low and first < after")
    best = covered.groupBy("join_key", "first", "next").agg(F.max(F.struct("rank", "place")).alias("source"))
    follows = (F.lag("next").over(network) == F.col("first")) & (F.lag("source.rank").over(network) == F.col("source.rank"))
    runs = best.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(network))
    joined = runs.groupBy("join_key", "run").agg(F.min("first").alias("start_ip_int"), (F.max("next") - 1).alias("end_ip_int"), F.first("source.place").alias("place"))
    texts = [int_to_ipv4(f"{end}_ip_int").alias(f"{end}_ip") for end in ("start", "end")]
    return joined.select(*texts, "start_ip_int", "end_ip_int", "join_key", "place.*")
