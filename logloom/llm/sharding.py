"""Shards of nearly equal size, by a minimax contiguous partition of ordered groups.

Texts are grouped by a hash, so equal texts share a group and a shard.  The
number of groups is fixed, whatever the table's size.  The groups stand in one
order, and each shard is a stretch of it.  A binary search finds the smallest
capacity for which greedy filling needs no more than the wanted shards; the
cuts are made there.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch

GROUPS = 65_536
# Parts of a shard within which rows are numbered on their own.
SLOT_PARTS = 256


def capacity_cuts(sizes: Column, capacity: Column) -> Column:
    """Places in ``sizes`` where shards start after the first, each filled in order up to ``capacity``."""

    def step(state: Column, size: Column) -> Column:
        full = state["filled"] + size > capacity
        return F.when(full, _state(F.array_append(state["cuts"], state["place"]), state["place"] + 1, size)).otherwise(
            _state(state["cuts"], state["place"] + 1, state["filled"] + size)
        )

    return F.aggregate(sizes, _state(F.array().cast("array<int>"), F.lit(0), F.lit(0).cast("long")), step)["cuts"]


def _state(cuts: Column, place: Column, filled: Column) -> Column:
    return F.struct(cuts.alias("cuts"), place.alias("place"), filled.alias("filled"))


def even_cuts(sizes: Column, capacity: Column, total: Column, shards: int) -> Column:
    """As ``capacity_cuts``, but a shard also ends where it comes closest to an even share of what was left."""

    def state(cuts: Column, place: Column, filled: Column, left: Column) -> Column:
        return F.struct(cuts.alias("cuts"), place.alias("place"), filled.alias("filled"), left.alias("left"))

    def step(now: Column, size: Column) -> Column:
        # ``left`` is what remained when the shard began.
        share = now["left"] / F.greatest(shards - F.size(now["cuts"]), F.lit(1))
        full = (now["filled"] > 0) & ((now["filled"] + size > capacity) | (now["filled"] + size / 2 > share))
        return F.when(
            full, state(F.array_append(now["cuts"], now["place"]), now["place"] + 1, size, now["left"] - now["filled"])
        ).otherwise(state(now["cuts"], now["place"] + 1, now["filled"] + size, now["left"]))

    start = state(F.array().cast("array<int>"), F.lit(0), F.lit(0).cast("long"), total)
    return F.aggregate(sizes, start, step)["cuts"]


def smallest_capacity(sizes: Column, total: Column, largest: Column, shards: int) -> Column:
    """The least capacity with which greedy filling needs at most ``shards`` shards."""
    low = F.greatest(F.ceil(total / shards).cast("long"), largest)
    # The upper bound always suffices: a shard closes only once it is above the mean.
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("long")
        fits = F.size(capacity_cuts(sizes, middle)) < shards
        return (
            F.when(state["low"] >= state["high"], state)
            .when(fits, F.struct(state["low"].alias("low"), middle.alias("high")))
            .otherwise(F.struct((middle + 1).alias("low"), state["high"].alias("high")))
        )

    steps = F.sequence(F.lit(1), F.ceil(F.log2(largest + 1)).cast("int") + 1)
    return F.aggregate(steps, bounds, halve)["high"]


def shard_by_bytes(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", overhead: int = 16, groups: int = GROUPS
) -> DataFrame:
    """Deal all rows into ``shards`` shards whose sizes in bytes are nearly equal.

    A row's size is its text's UTF-8 bytes (none for null) plus ``overhead``.
    Equal texts share a shard; null and empty texts count as equal.  Returns
    one row per row of ``docs``: the id, ``size``, ``text_crc32`` (of the UTF-8
    text), ``shard`` (from 0) and ``slot`` (the row's number in its shard, from
    0 without gaps).  Null ids and repeated rows take slots like any others.
    With fewer groups than shards, some shards stay empty.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = scratch.save(
        docs.select(
            docs[id_column].alias("id"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
        )
    )
    # Dealt out by size, back and forth, every stretch of the order holds large
    # and small groups alike, and cuts fall between small ones.
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    rank = F.row_number().over(Window.orderBy(F.desc("size"), "group")) - 1
    pile, depth = F.pmod(rank, F.lit(shards)), F.floor(rank / shards)
    pile = F.when(depth % 2 == 0, pile).otherwise(shards - 1 - pile)
    dealt = sizes.select("group", "size", pile.alias("pile"), depth.alias("depth"))
    place = F.row_number().over(Window.orderBy("pile", "depth")) - 1
    ordered = scratch.save(dealt.select("group", "size", place.alias("place")))
    # One row holds the sizes of all groups: a list of fixed length.
    line = ordered.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "size"))), lambda x: x["size"]).alias("sizes"))
    line = line.where(F.size("sizes") > 0).withColumn("total", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))
    line = scratch.save(line.withColumn("largest", F.array_max("sizes")))
    sizes_, total = F.col("sizes"), F.col("total")
    line = scratch.save(line.withColumn("capacity", smallest_capacity(sizes_, total, F.col("largest"), shards)))
    even, tight = even_cuts(sizes_, F.col("capacity"), total, shards), capacity_cuts(sizes_, F.col("capacity"))
    cuts = scratch.save(line.select(even.alias("even"), tight.alias("tight")))
    cuts = cuts.select(F.when(F.size("even") < shards, F.col("even")).otherwise(F.col("tight")).alias("cuts"))
    # One row and at most ``groups`` rows: both sides have a fixed bound.
    homes = ordered.join(F.broadcast(cuts)).select("group", F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))).alias("shard"))
    placed = rows.join(F.broadcast(homes), "group").withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS)).cast("int"))
    placed = placed.select("id", "size", "text_crc32", "shard", "part")
    # Rows are numbered within parts of a shard; earlier parts' counts come on top.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    numbered = placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "part"])
    return numbered.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
