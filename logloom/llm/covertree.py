"""Near-duplicate vectors by dual traversal of cover trees.

A cover tree holds a set of points in nested levels.  Each level's centres
cover the points below them within a radius that halves from level to level.
Two trees are walked together.  A pair of nodes whose centres are further
apart than the link distance plus both covering radii cannot hold a link and
is dropped with everything below it.  A pair that lies wholly within the link
distance is linked without looking inside.

Vectors are compared only with equal labels.  A label's vectors are dealt into
blocks, and each task walks the trees of two blocks, so a label may hold any
share of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.components import components
from logloom.sources.scratch import Scratch
from logloom.llm.vectors import usable

BLOCK = 8_000
# Nodes this small are compared point by point.
LEAF = 16
# Above this share of surviving child pairs, splitting further saves nothing.
DENSE = 0.25
ROUNDING = 1e-9


class Node:
    """A ball around ``centre`` holding the points ``places``; a leaf has no children."""

    __slots__ = ("centre", "radius", "places", "children", "centres", "radii")

    def __init__(self, points: np.ndarray, places: np.ndarray, scale: float) -> None:
        self.centre = points[places[0]]
        away = np.sqrt(((points[places] - self.centre) ** 2).sum(axis=1))
        self.radius, self.places, self.children = float(away.max()), places, []
        if len(places) > LEAF and self.radius > ROUNDING:
            while scale >= self.radius:
                scale /= 2
            left = places
            while len(left):
                near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= scale**2
                near[0] = True
                self.children.append(Node(points, left[near], scale))
                left = left[~near]
            self.centres = np.stack([child.centre for child in self.children])
            self.radii = np.array([child.radius for child in self.children])


def cover_tree(points: np.ndarray) -> Node:
    return Node(points, np.arange(len(points)), 2.0)


class Links:
    """Links found between the points of two trees: how many each left point has, and what they connect.

    A right point counts once for each of its ``copies``.
    """

    def __init__(self, left: int, copies: np.ndarray) -> None:
        self.counts = np.zeros(left, np.int64)
        self.group = np.arange(left + len(copies))  # parents of a union-find forest
        self.left = left
        self.copies = copies

    def root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(self.left + j)
        self.group[max(a, b)] = min(a, b)

    def add_all(self, left: np.ndarray, right: np.ndarray) -> None:
        """Every one of ``left`` is linked to every one of ``right``."""
        self.counts[left] += self.copies[right].sum()
        for i in left:
            self.join(i, right[0])
        for j in right:
            self.join(left[0], j)

    def add(self, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
        self.counts[left] += linked @ self.copies[right]
        open_ = linked.copy()
        while open_.any():
            # One row joins all its columns; rows that share a column follow at once.
            row = int(open_.any(axis=1).argmax())
            columns = np.flatnonzero(open_[row])
            for j in columns:
                self.join(left[row], right[j])
            for i in np.flatnonzero(open_[:, columns].any(axis=1)):
                self.join(left[i], right[columns[open_[i, columns].argmax()]])
            open_[:, columns] = False


def traverse(a: Node, b: Node, left: np.ndarray, right: np.ndarray, cosine: float, links: Links) -> None:
    """Collect the links of unit vectors ``left`` below node ``a`` and ``right`` below ``b``."""

    def compare(ours: np.ndarray, theirs: np.ndarray) -> None:
        for at in range(0, len(ours), 512):
            some = ours[at : at + 512]
            linked = left[some] @ right[theirs].T >= cosine
            if linked.any():
                links.add(some, theirs, linked)

    reach = np.sqrt(2 - 2 * cosine)
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        gap = float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
        if gap > reach + a.radius + b.radius + ROUNDING:
            continue
        if gap + a.radius + b.radius < reach - ROUNDING:
            links.add_all(a.places, b.places)
        elif not a.children and not b.children or len(a.places) * len(b.places) <= LEAF * LEAF:
            compare(a.places, b.places)
        else:
            ours, centres, radii = (a.children, a.centres, a.radii) if a.children else ([a], a.centre[None], np.array([a.radius]))
            theirs, others, reaches = (b.children, b.centres, b.radii) if b.children else ([b], b.centre[None], np.array([b.radius]))
            for at in range(0, len(ours), 512):
                squares = (centres[at : at + 512] ** 2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * centres[at : at + 512] @ others.T
                most = reach + radii[at : at + 512, None] + reaches + ROUNDING
                near = squares <= most**2 + ROUNDING
                if near.size > LEAF and near.mean() > DENSE:
                    compare(np.concatenate([child.places for child in ours[at : at + 512]]), b.places)
                else:
                    pairs += [(ours[at + i], theirs[j]) for i, j in np.argwhere(near)]


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block: int = BLOCK,
) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine``.

    Returns one row per row with an id: the id, ``n_links`` (other vectors
    linked to it), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (true for that smallest id).  A null label and a
    vector that is null, empty, zero or holds null or non-finite components
    link with nothing.  Rows that repeat an id count as one vector.  Vectors of
    one label must have one length.
    """
    scratch = Scratch(vectors.sparkSession, "covertree")
    rows = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        F.when(usable(vector_column), F.transform(vector_column, lambda x: x.cast("double"))).alias("vector"),
    )
    rows = scratch.save(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    linkable = rows.where("label is not null and exists(vector, x -> x <> 0)")
    # Equal vectors are one point that counts as often as it occurs.
    points = scratch.save(linkable.groupBy("label", "vector").agg(F.min("id").alias("point"), F.count("*").alias("copies")))
    blocks = points.groupBy("label").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = points.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["label", "point", "copies", "vector", "own"]
    left = dealt.select(*columns, others.alias("other")).withColumnRenamed("own", "a").withColumnRenamed("other", "b")
    right = dealt.select(*columns, others.alias("other")).withColumnRenamed("other", "a").withColumnRenamed("own", "b")

    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(ours) or not len(theirs):
            return pd.DataFrame({"point": [], "links": [], "joined": []}, dtype="int64")
        ours, theirs = (frame.sort_values("point", ignore_index=True) for frame in (ours, theirs))
        units = [np.stack(frame["vector"].to_numpy()) for frame in (ours, theirs)]
        units = [v / np.abs(v).max(axis=1, keepdims=True) for v in units]
        units = [v / np.sqrt((v**2).sum(axis=1, keepdims=True)) for v in units]
        links = Links(len(ours), theirs["copies"].to_numpy())
        tree = cover_tree(units[0])
        other = tree if ours["a"][0] == ours["b"][0] else cover_tree(units[1])
        traverse(tree, other, *units, cosine, links)
        ids = np.concatenate([ours["point"], theirs["point"]])
        roots = np.array([links.root(i) for i in range(len(ids))])
        return pd.DataFrame({"point": ids, "links": np.concatenate([links.counts, np.zeros(len(theirs), np.int64)]), "joined": ids[roots]})

    keys = ["label", "a", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "point long, links long, joined long")
    found = scratch.save(found.where("links > 0 or point <> joined"))
    counts = found.groupBy("point").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("point").alias("a"), F.col("joined").alias("b")), scratch)
    # A point is linked to itself, once for each copy; a row is not.
    per_point = points.join(counts, "point").join(groups.withColumnRenamed("id", "point"), "point", "left")
    per_point = per_point.select("label", "vector", F.col("links") - 1, F.coalesce("component", "point")).toDF("label", "vector", "n_links", "component_id")
    result = rows.join(per_point, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
