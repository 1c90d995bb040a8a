"""Near-duplicate texts by a chosen-path similarity join on word shingles.

Every distinct shingle set gets a sketch: its smallest token under each of
``SKETCH`` hash orders.  A tree starts by sending each set down the branch of
one such token, so that similar sets mostly take the same branch and others
rarely do.  Branches that are still large split again by further tokens.
Small nodes are compared exhaustively.  Independent trees repeat this, which
brings the share of pairs that never meet close to zero: a pair at similarity
0.8 misses one unsplit branch with probability 0.2, and ten of them with
probability 1e-7.  Sketches that differ too much by chance lose a few pairs in a
million more, see ``SLACK``.

Sketches only propose pairs.  A link counts after the full shingle sets agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.shingles import shingle_set
from logloom.operators.components import components
from logloom.sources.scratch import Scratch, tasks_for
from logloom.sources.tables import broadcast_if_small

SKETCH = 64
TREES = 10
# Largest node that is compared exhaustively.
NODE_LIMIT = 4000
# Sketches of large nodes' pivots up to this many are broadcast.
PIVOTS_BROADCAST = 50_000
# How often a large node splits by further tokens.
LEVELS = 3
# Rows with sketches, and bytes of whole shingle sets, that one task holds at a time.
SKETCH_ROWS = 20_000
SET_BYTES = 8 << 20
# Texts that a task holds as Python strings at a time.
TEXTS = 1_000
# A pair whose sketches agree in fewer places is not compared further: 36 of 64
# at a threshold of 0.8.  All trees share the sketch, so none brings such a pair
# back.  At a similarity equal to the threshold, about 4 in a million fall below.
SLACK = 4.8 * (0.8 * 0.2 / SKETCH) ** 0.5

_ORDERS = np.random.default_rng(11).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """32 bits of the smallest token under each hash order."""
    low = np.full(SKETCH, 2**64 - 1, np.uint64)
    for at in range(0, len(tokens), 4096):
        np.minimum(low, (tokens[at : at + 4096, None] * _ORDERS).min(axis=0), out=low)
    return (low >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set_key, mins) of each document; ``set_key`` is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, keys, mins = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingle_set(text, width)
                sizes.append(len(tokens))
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                mins.append(sketch(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(mins, pa.list_(pa.int32()))],
                ["id", "n_shingles", "set_key", "mins"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, set_key binary, mins array<int>")


def _nodes(sets: DataFrame, scratch: Scratch, trees: int, node_limit: int) -> DataFrame:
    """(id, node): the small nodes of all trees, each with at least two sets."""

    def shared(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("pivot")).where("size > 1")
        return scratch.save(rows.join(sizes, "node"))

    first = sets.select("id", F.posexplode(F.slice("mins", 1, trees)).alias("tree", "token"))
    level = shared(first.select("id", F.xxhash64("tree", "token").alias("node")))
    small = level.where(F.col("size") <= node_limit).select("id", "node")
    depth = 0
    while not (large := level.where(F.col("size") > node_limit)).isEmpty():
        # Most sets of a dense node resemble its pivot, and no token would part
        # them.  They are dealt into blocks instead.  The pivot and the sets
        # unlike it go to every block, so these still meet all others.
        pivots = sets.join(large.select(F.col("pivot").alias("id")).distinct(), "id", "left_semi")
        # One row per large node: few, so the join need not gather a node's rows in one task.
        pivots = broadcast_if_small(pivots.select(F.col("id").alias("pivot"), F.col("mins").alias("pivot_mins")), PIVOTS_BROADCAST)
        agree = F.size(F.filter(F.zip_with("mins", "pivot_mins", lambda a, b: a == b), lambda same: same))
        rows = large.join(sets.select("id", "mins"), "id").join(pivots, "pivot")
        rows = rows.withColumn("near", (agree >= 0.9 * SKETCH) & (F.col("id") != F.col("pivot")))
        counts = rows.groupBy("node").agg(F.count_if("near").alias("n_near"), F.count_if(~F.col("near")).alias("n_far"))
        rows = scratch.save(rows.drop("pivot_mins", "pivot", "size").join(counts, "node"))
        dense = rows.where(F.col("n_far") <= node_limit)
        blocks = F.ceil(F.col("n_near") / node_limit).cast("int")
        block = F.when(F.col("near"), F.array(F.pmod(F.hash("node", "id"), blocks))).otherwise(
            F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0)))
        )
        dealt = dense.select("id", "node", F.explode(block).alias("block")).select("id", F.xxhash64("node", "block").alias("node"))
        small = small.union(dealt)
        rest = rows.where(F.col("n_far") > node_limit)
        if depth == LEVELS:
            # What is still large holds many similar sets.  Every two of its
            # blocks form a node, so all pairs meet.
            halves = F.ceil((F.col("n_near") + F.col("n_far")) * 2 / node_limit).cast("int")
            one, other = F.pmod(F.hash("id"), halves), F.explode(F.sequence(F.lit(0), halves - 1)).alias("other")
            blocks = rest.select("id", "node", one.alias("one"), other)
            both = F.xxhash64("node", F.least("one", "other"), F.greatest("one", "other"))
            return small.union(blocks.select("id", both.alias("node")))
        # Other large nodes split by the token at one place of the sketch, and
        # half of them at a second place too.  That makes up for the similar
        # sets that a split parts.
        places = F.array(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SKETCH)))
        second = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(2 * SKETCH))
        places = F.when(second < SKETCH, F.array_union(places, F.array(second))).otherwise(places)
        split = rest.select("id", "node", "mins", F.explode(places).alias("place"))
        token = F.get("mins", F.col("place").cast("int"))
        depth += 1
        level = shared(split.select("id", F.xxhash64("node", "place", token).alias("node")))
        small = small.union(level.where(F.col("size") <= node_limit).select("id", "node"))
    return small


def _groups(alike: np.ndarray) -> np.ndarray:
    """Component number of each row of a symmetric matrix of links."""
    group = np.full(len(alike), -1)
    for start in range(len(alike)):
        if group[start] < 0:
            front = np.zeros(len(alike), bool)
            front[start] = True
            while front.any():
                group[front] = start
                front = alike[front].any(axis=0) & (group < 0)
    return group


def _alike(mins: np.ndarray, least: float) -> np.ndarray:
    """Which sketches agree in at least the share ``least`` of their places."""
    same = np.zeros((len(mins), len(mins)), np.uint8)
    for place in mins.T:
        same += place[:, None] == place
    return same >= least * SKETCH


def _candidates(nodes: DataFrame, sets: DataFrame, rows: int, least: float) -> DataFrame:
    """(id, cluster, size): sets that resemble another one of their node, by connected sketches.

    A cluster's key is made from its members, so a cluster that several trees
    find appears once.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["node", "id"])
        ids, mins = frame["id"].to_numpy(), np.stack(frame["mins"].to_numpy())
        cuts = np.flatnonzero(np.diff(frame["node"].to_numpy())) + 1
        found: dict[bytes, np.ndarray] = {}
        for start, end in zip([0, *cuts], [*cuts, len(frame)]):
            if end - start == 2:
                pairs = [slice(start, end)] if (mins[start] == mins[start + 1]).sum() >= least * SKETCH else []
            elif end - start > 2:
                group = _groups(_alike(mins[start:end], least))
                order = np.argsort(group, kind="stable")
                pairs = [start + part for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(part) > 1]
            else:
                pairs = []
            for members in pairs:
                found[hashlib.blake2b(ids[members].tobytes(), digest_size=16).digest()] = ids[members]
        return pd.DataFrame(
            {
                "id": np.concatenate([*found.values(), np.empty(0, np.int64)]).astype(np.int64),
                "cluster": [key for key, members in found.items() for _ in members],
                "size": [len(members) for members in found.values() for _ in members],
            }
        )

    part = F.pmod(F.xxhash64("node"), F.lit(tasks_for(rows, SKETCH_ROWS)))
    joined = nodes.join(sets.select("id", "mins"), "id").withColumn("part", part)
    return joined.groupBy("part").applyInPandas(compare, "id long, cluster binary, size long").distinct()


def _verified(clusters: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """(a, b): for each set of a cluster the smallest ``known`` it belongs with, checked on whole sets.

    ``clusters`` has (id, cluster, known); sets with equal ``known`` are already connected.
    """

    def connected(known: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(sets)), sizes)
        _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Sets made of the cluster's commonest tokens come first: they link most others.
        commonness = np.bincount(owner, counts[place]) / sizes
        group, own = known.copy(), None
        in_set = np.zeros(len(counts), bool)
        for i in np.argsort(-commonness, kind="stable"):
            if group[i] != own:
                # Only sets outside the own component are left to compare.
                own = group[i]
                inside = (group != own)[owner]
                others, owners = place[inside], owner[inside]
            if not len(others):
                continue
            tokens = place[ends[i] - sizes[i] : ends[i]]
            in_set[tokens] = True
            common = np.bincount(owners[in_set[others]], minlength=len(sets))
            in_set[tokens] = False
            hits = (common > 0) & (100 * common >= percent * (sizes[i] + sizes - common))
            if hits.any():
                joined = np.isin(group, [own, *group[hits]])
                group[joined] = group[joined].min()
                own = None
        return group

    def check(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cluster", "id"], ignore_index=True)
        frame["b"] = frame["known"]
        for _, cluster in frame.groupby("cluster"):
            sets = [np.frombuffer(data, np.uint64) for data in cluster["tokens"]]
            frame.loc[cluster.index, "b"] = connected(cluster["known"].to_numpy(), sets)
        changed = frame[frame["known"] != frame["b"]]
        return pd.DataFrame({"a": changed["known"], "b": changed["b"]})

    total = clusters.join(tokens.select("id", F.length("tokens").alias("bytes")), "id").agg(F.sum("bytes")).first()[0]
    part = F.pmod(F.xxhash64("cluster"), F.lit(tasks_for(total or 0, SET_BYTES)))
    joined = clusters.join(tokens, "id").withColumn("part", part)
    return joined.groupBy("part").applyInPandas(check, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    trees: int = TREES,
    node_limit: int = NODE_LIMIT,
) -> DataFrame:
    """Group texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs`` with an id: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, the row itself included)
    and ``kept`` (true for that smallest id).  Texts without words (null,
    empty, blank) have no shingles and link with nothing.  Rows that repeat an
    id share its component.  Rows with a null id are left out.
    """
    scratch = Scratch(docs.sparkSession, "neardup")
    source = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("id is not null")
    sketched = scratch.save(_sketched(source, width))
    # Equal sets are one class, represented by the smallest id.
    classes = sketched.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.first("mins").alias("mins"))
    classes = scratch.save(classes)
    sets = classes.groupBy("id").agg(F.min_by("mins", "set_key").alias("mins"))
    nodes = scratch.save(_nodes(sets, scratch, trees, node_limit))
    candidates = scratch.save(_candidates(nodes, sets, nodes.count(), percent / 100 - SLACK))

    wanted = candidates.select("id").distinct()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [shingle_set(text, width).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "tokens"])

    tokens = scratch.save(source.join(wanted, "id", "left_semi").mapInArrow(tokenize, "id long, tokens binary"))

    # The first look takes each set's largest cluster and connects most of
    # every group; the second only has to check clusters that still hold
    # several components.
    largest = candidates.groupBy("id").agg(F.max(F.struct("size", "cluster")).alias("largest"))
    first_look = largest.select("id", "largest.cluster", F.col("id").alias("known"))
    links = scratch.save(_verified(first_look, tokens, percent))
    # A set is in one cluster here, so these links already name its component.
    known = links.select(F.col("a").alias("id"), F.col("b").alias("component")).distinct()
    labelled = candidates.join(known, "id", "left").select("id", "cluster", F.coalesce("component", "id").alias("known"))
    mixed = labelled.groupBy("cluster").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high")
    rest = scratch.save(labelled.join(mixed.select("cluster"), "cluster"))
    more = scratch.save(_verified(rest, tokens, percent))

    members = sketched.select("id", "set_key").join(classes.select(F.col("id").alias("b"), "set_key"), "set_key")
    groups = components(links.union(more), scratch).select(F.col("id").alias("b"), "component")
    found = members.join(groups, "b", "left").select("id", F.coalesce("component", "b").alias("component_id"))
    found = scratch.save(found.groupBy("id").agg(F.min("component_id").alias("component_id")))
    result = sketched.select("id", "n_shingles").join(found, "id", "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
