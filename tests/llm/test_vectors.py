import math

import numpy as np
from pyspark.sql import functions as F

from logloom.llm import covertree, topk

ODD_VECTORS = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [math.inf], [1.0] * 7 + [math.nan]]


def vectors(count, seed, size=8):
    """Invented vectors: some alone, some in tight clusters, some equal."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(count // 10, size))
    points = centres[random.integers(0, len(centres), count)] + random.normal(size=(count, size)) * random.choice([0, 0.05, 1], (count, 1))
    return [[float(np.float32(x)) for x in point] for point in points]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id long, embedding array<double>, label int, id string")


def test_links_equal_comparison_of_all_pairs(spark):
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors(600, 1))]
    rows += [(1000 + i, v, 1) for i, v in enumerate(ODD_VECTORS)] + rows[:1]
    plain = {i: [v, label] for i, v, label in rows}
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, (v, label) in plain.items() if i < 1000 and label}
    links = {i: {j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.98} for i in good}
    for block in (8000, 70):
        found = covertree.near_duplicate_vectors(table(spark, rows), block=block).collect()
        assert sorted(r.vec_id for r in found) == sorted(plain)
        for r in found:
            reached, front = {r.vec_id}, {r.vec_id}
            while front:
                front = set().union(*(links.get(i, set()) for i in front)) - reached
                reached |= front
            assert (r.n_links, r.component_id, r.kept) == (len(links.get(r.vec_id, ())), min(reached), min(reached) == r.vec_id)
    assert covertree.near_duplicate_vectors(table(spark, rows).limit(0)).count() == 0


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    rows = [(i, v, 0) for i, v in enumerate(vectors(500, 2))] + [(1000 + i, v, 0) for i, v in enumerate(ODD_VECTORS) if i != 2]
    whole = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if i < 1000}
    expected = set()
    for q in range(0, 500, 7):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    for block in (8000, 90):
        monkeypatch.setattr(topk, "CANDIDATE_BLOCK", block)
        monkeypatch.setattr(topk, "QUERY_BLOCK", block)
        monkeypatch.setattr(topk, "STEP", 32)
        found = topk.top_k(table(spark, rows + rows[:2]), F.col("vec_id") % 7 == 0, k=5)
        assert {tuple(r) for r in found.collect()} == expected


def test_few_or_no_candidates(spark):
    rows = table(spark, [(0, [1.0, 2.0], 1), (1, [1.0, 0.0], 1)])
    assert [tuple(r) for r in topk.top_k(rows, F.col("vec_id") == 0, k=5).collect()] == [(0, 1, 1, 4096)]
    assert topk.top_k(rows.limit(0), F.lit(True), k=5).count() == 0
