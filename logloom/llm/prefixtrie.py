"""The trie of shared conversation beginnings, cut recursively at half depth.

Conversations that begin with the same turns share a path from the root.  The
trie is built over the rows of turns, so that neither a long conversation nor a
popular beginning has to fit into one task:

* Naming.  Turns are cut into halves, quarters and so on.  The name of a half
  comes from the names of its own halves, and the name of the beginning before
  each cut is passed down to the part after it.  After as many steps as the
  longest conversation has doublings, each turn knows the name of the
  beginning that it ends.
* Totals.  Nodes are first trees of their own.  Trees that hang below a cut are
  then grafted onto the path above it, for cuts at odd depths first and at half
  depth last, so each node collects the total of its subtree in as few steps.

Names are two independent 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch

# Turns of one conversation within this many turn numbers are sorted together.
TURN_BLOCK = 1_024
# Ids of conversations that end at one node are joined in blocks of this many.
END_BLOCK = 10_000
_NAME = ["name", "name2"]


def _name(*parts: Column) -> list[Column]:
    return [F.xxhash64(*parts).alias("name"), F.xxhash64(F.lit("second"), *parts).alias("name2")]


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text), with places from 0 in the order of ``turn``, nulls first.

    Turns with equal numbers stand in the order of role and text.  Null roles
    and texts become empty; rows without a ``conv_id`` are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")], F.floor(F.col("turn") / TURN_BLOCK).alias("block")
    )
    within = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("conv_id", "block").count().withColumn("before", F.sum("count").over(earlier)).where("before is not null")
    numbered = rows.withColumn("within", within).alias("r")
    same = (F.col("r.conv_id") == F.col("o.conv_id")) & F.col("r.block").eqNullSafe(F.col("o.block"))
    place = F.coalesce("o.before", F.lit(0)) + F.col("within") - 1
    return numbered.join(offsets.alias("o"), same, "left").select("r.conv_id", place.alias("place"), "role", "text")


def _beginnings(turns: DataFrame, levels: int) -> DataFrame:
    """(conv_id, place, up, up2): the name of what stands before each place; ``turns`` has a name a place."""
    root = [F.lit(0).cast("long").alias("up"), F.lit(0).cast("long").alias("up2")]
    if not levels:
        return turns.select("conv_id", "place", *root)
    left = [F.max(F.when(F.col("place") % 2 == 0, F.col(name))).alias(f"left_{name}") for name in _NAME]
    right = [F.max(F.when(F.col("place") % 2 == 1, F.col(name))).alias(f"right_{name}") for name in _NAME]
    pairs = turns.groupBy("conv_id", F.floor(F.col("place") / 2).alias("pair")).agg(*left, *right)
    halves = pairs.select("conv_id", F.col("pair").alias("place"), *_name("left_name", "left_name2", "right_name", "right_name2"))
    upper = _beginnings(halves, levels - 1).withColumnRenamed("place", "pair")
    after = _name("up", "up2", "left_name", "left_name2")
    first = F.struct((F.col("pair") * 2).alias("place"), "up", "up2")
    second = F.struct((F.col("pair") * 2 + 1).alias("place"), after[0].alias("up"), after[1].alias("up2"))
    both = F.when(F.col("right_name").isNull(), F.array(first)).otherwise(F.array(first, second))
    return pairs.join(upper, ["conv_id", "pair"]).select("conv_id", F.inline(both))


def _graft(nodes: DataFrame, paths: DataFrame, levels: int, scratch: Scratch) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over each node's subtree.

    ``nodes`` has depth and one member's ``conv_id``, by which ``paths`` gives the nodes above.
    """
    totals = nodes.select("depth", *_NAME, "conv_id", "n_leaves", "saved_tokens")
    for level in range(levels):
        height = 2**level
        hanging = totals.where(F.col("depth") % (2 * height) == height)
        above = F.explode(F.sequence(F.col("depth") - height, F.col("depth") - 1))
        grafts = hanging.select("conv_id", above.alias("depth"), "n_leaves", "saved_tokens")
        grafts = grafts.join(paths, ["conv_id", "depth"]).select(*totals.columns)
        merged = totals.union(grafts).groupBy("depth", *_NAME)
        totals = merged.agg(*[f(name).alias(name) for f, name in ((F.min, "conv_id"), (F.sum, "n_leaves"), (F.sum, "saved_tokens"))])
        # Each step reads its predecessor twice.
        totals = scratch.save(totals)
    return totals.select(*_NAME, "n_leaves", "saved_tokens")


def _digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's lists of ids, which arrive in order and are joined by commas."""
    node, digest = None, hashlib.sha256()
    for part in parts:
        done = []
        for name, name2, ids in zip(part["name"], part["name2"], part["ids"]):
            if node == (name, name2):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (name, name2), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*_NAME, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NAME, "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    # Ids are distinct whole numbers, so no block can hold more than END_BLOCK.
    lists = last.groupBy(*_NAME, F.floor(F.col("conv_id") / END_BLOCK).alias("block")).agg(ids.alias("ids"))
    ordered = lists.repartition(*_NAME).sortWithinPartitions(*_NAME, "block").drop("block")
    return ordered.mapInPandas(_digest, "name long, name2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has the whole numbers ``conv_id`` and ``turn``, and ``role`` and
    ``text``; ``number_turns`` says how they are ordered.  ``conversations``
    names further ids, which may have no turns.  Without any conversation there
    is no node.  Returns ``conv_id`` (the smallest with this beginning),
    ``depth`` (its turns), ``parent_conv_id`` (that of the beginning without
    the last turn), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, which includes its top), ``saved_tokens`` (bytes
    of text that need no second computation when beginnings are shared, summed
    over the subtree) and ``ends_sha256`` (of the sorted ids that end here).
    """
    scratch = Scratch(turns.sparkSession, "trie")
    numbered = number_turns(turns)
    numbered = scratch.save(numbered.select("conv_id", "place", *_name("role", "text"), F.octet_length("text").cast("long").alias("bytes")))
    longest = (numbered.agg(F.max("place")).first()[0] or 0) + 1
    levels = (longest - 1).bit_length()
    path = numbered.join(_beginnings(numbered.select("conv_id", "place", *_NAME), levels), ["conv_id", "place"])
    path = path.select("conv_id", (F.col("place") + 1).alias("depth"), *_name("up", "up2", "name", "name2"), "bytes")
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    tops = ids.distinct().select("conv_id", *[zero.alias(name) for name in ("depth", *_NAME, "bytes")])
    paths = scratch.save(path.union(tops))

    nodes = paths.groupBy("depth", *_NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("up"), F.col("name2").alias("up2"))
    nodes = scratch.save(nodes.join(above, ["conv_id", "depth"], "left"))
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("name"), F.col("up2").alias("name2")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NAME, "left").withColumn("n_children", F.coalesce("n_children", zero))
    own = nodes.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
    own = scratch.save(own.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")))
    totals = _graft(own, paths.select("conv_id", "depth", *_NAME), longest.bit_length(), scratch)
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *_NAME)).alias("end")).select("conv_id", "end.name", "end.name2")
    parents = own.select(F.col("name").alias("up"), F.col("name2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    joined = own.drop("n_leaves", "saved_tokens").join(totals, _NAME).join(_ends(last), _NAME, "left").join(parents, ["up", "up2"], "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return joined.select("conv_id", F.col("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
