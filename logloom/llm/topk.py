"""Exact top-k search by inner product, with a pivot table that rules candidates out.

For vectors q and x, the inner product is (|q|^2 + |x|^2 - d(q, x)^2) / 2.
Distances to a pivot p bound the last term from below: d(q, x) is at least
|d(q, p) - d(x, p)|.  The largest of these bounds over many pivots therefore
gives an upper bound of the score.  A query looks at candidates in the order
of their bounds and stops once no bound left can reach its k-th best score.

Queries and candidates are both cut into blocks, and a task compares one block
with another.  So neither side has to fit on one machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch, tasks_for
from logloom.llm.vectors import usable

PIVOTS = 16
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 8_000
# Candidates that a query scores before it looks at the next bounds.
STEP = 1_024


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other, found greedily from the first one."""
    chosen = [0]
    nearest = ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, pivots: int = PIVOTS
) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` best other ids; equal scores prefer the smaller id.

    Components are whole numbers held as floats, small enough for exact sums.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    table = choose_pivots(vectors, pivots)
    to_pivots, norms = distances(vectors, table).T.copy(), (vectors**2).sum(axis=1)
    found = []
    for query_id, query, query_to_pivots in zip(query_ids, queries, distances(queries, table)):
        least = np.zeros(len(ids))
        for row, own in zip(to_pivots, query_to_pivots):
            np.maximum(least, np.abs(row - own), out=least)
        # Half a unit makes up for rounding; scores are whole numbers.
        bounds = (norms + query @ query - least**2) / 2 + 0.5
        bounds[ids == query_id] = -np.inf
        best_scores, best_places = np.empty(0), np.empty(0, np.int64)
        left = np.arange(len(ids))
        while len(left):
            if len(left) > STEP:
                parts = np.argpartition(-bounds[left], STEP - 1)
                now, left = left[parts[:STEP]], left[parts[STEP:]]
            else:
                now, left = left, left[:0]
            now = now[ids[now] != query_id]
            scores = np.concatenate([best_scores, vectors[now] @ query])
            places = np.concatenate([best_places, now])
            top = np.lexsort((places, -scores))[:k]
            best_scores, best_places = scores[top], places[top]
            if len(top) == k:
                left = left[bounds[left] >= best_scores[-1]]
        found += [(query_id, ids[place], int(score)) for place, score in zip(best_places, best_scores)]
    return found


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Each component x counts as floor(``scale`` * x), so scores are whole
    numbers and ties are exact; ties go to the smaller id.  A query is not its
    own result.  Rows whose id or vector is null, and vectors that are empty or
    hold null or non-finite components, take no part; nor do repeated rows of
    an id beyond the first.  All vectors must have one length.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = scratch.save(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = tasks_for(counts[0], CANDIDATE_BLOCK), tasks_for(counts[1], QUERY_BLOCK)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    candidates = candidates.select("*", every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("query_block"))
    queries = queries.select("*", every(blocks).alias("block"))

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(offered):
            found = best_in_block(
                asked["id"].to_numpy(), np.stack(asked["vector"].to_numpy()), offered["id"].to_numpy(), np.stack(offered["vector"].to_numpy()), k
            )
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    keys = ["block", "query_block"]
    partial = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = partial.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
