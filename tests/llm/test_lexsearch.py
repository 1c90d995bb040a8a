"""Ranked search against scoring every document.  All texts are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest

from logloom.llm import lexsearch
from logloom.llm.lexsearch import search


def score_all(docs, items, k):
    counts = [(doc, Counter(lexsearch.terms(text))) for doc, text in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding, asked, rows = Counter(term for _, c in counts for term in c), {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(lexsearch.terms(text))
    for item, terms in asked.items():
        scored = []
        for doc, c in counts:
            norm = 100 - 50 + 50 * c.total() * documents // max(length, 1)
            worth = {t: 10**9 * c[t] // (1000 * c[t] + 20 * norm) for t in terms & c.keys()}
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * w for t, w in worth.items())
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("blocks", [1, 4])
def test_equals_scoring_every_document(spark, documents, rng, monkeypatch, blocks):
    monkeypatch.setattr(lexsearch, "BLOCK_QUERIES", 12 // blocks)
    pool = [f"w{n}" for n in range(40)] + ["É", "é", "Ab", "aB"]
    text = lambda n: " ".join(rng.choices(pool, weights=range(1, 45), k=n))
    docs = [(n, text(rng.randint(1, 50))) for n in range(300)]
    docs += [(n, docs[7][1]) for n in range(400, 420)] + [(None, text(9)), (500, None), (501, " .,"), (502, text(5_000)), (7, text(3))]
    items = [(n, text(6)) for n in range(10)] + [(3, text(4)), (None, "w1 w2"), (11, None), (12, "unknown")]
    found = search(documents(docs), spark.createDataFrame(items, "item_id long, text string"), k=15)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == score_all(docs, items, 15)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents([]), items).count() == 0
    assert search(documents([(1, "a")]), items.limit(0)).count() == 0


def test_sketch_bounds_never_fall_below_scores(rng):
    vocabulary = {f"t{n}".encode(): n for n in range(200)}
    texts = [" ".join(f"t{rng.randint(0, 199)}" for _ in range(30)) for _ in range(500)]
    postings = lexsearch.Postings(texts, vocabulary)
    worth = lexsearch.impacts(postings.counts, postings.lengths[postings.documents], 500, 15_000)
    queries = [rng.sample(range(200), 8) for _ in range(20)]
    # With 4 places, most terms share one, so bounds are loose and only exact scores can rank.
    few, many = [lexsearch.Searcher(queries, vocabulary, np.arange(200), 10, places) for places in (4, 1024)]
    for searcher in (few, many):
        searcher.add(np.arange(500), postings, worth)
    for a, b in zip(few.best, many.best):
        assert a[0].tolist() == b[0].tolist() and a[1].tolist() == b[1].tolist()
