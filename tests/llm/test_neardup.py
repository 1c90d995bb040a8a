import itertools

import numpy as np
import pytest

from logloom.llm import neardup
from logloom.operators.components import components
from logloom.sources.scratch import Scratch
from logloom.llm.shingles import shingle_set


def plain_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, width, percent):
    """Smallest reachable id of each row, by comparing all pairs."""
    sets = [(i, plain_shingles(text, width)) for i, text in rows]
    group = {i: i for i, _ in rows}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def corpus(rng, originals, copies):
    """Invented texts, each with copies that differ in a growing number of words."""
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(originals):
        text = rng.choices(words, k=rng.randrange(30, 200))
        texts.append(text)
        for copy in range(copies):
            changed = list(text)
            for _ in range(copy % 6):
                changed[rng.randrange(len(text))] = rng.choice(words)
            texts.append(changed)
    rng.shuffle(texts)
    return list(enumerate(" ".join(text) for text in texts))


def test_shingle_sets():
    for text in ["", " \t ", "a", "A b\x0bC", "a b c d e a b c d e", "ÀB àb  x\x1cy z q"]:
        assert len(shingle_set(text, 4)) == len(plain_shingles(text, 4))
    assert np.array_equal(shingle_set("A  b c D e", 4), shingle_set("a b C\td\ne", 4))
    assert not np.array_equal(shingle_set("À b c d", 4), shingle_set("à b c d", 4))


@pytest.mark.parametrize("node_limit", [4000, 30])
def test_groups_equal_comparison_of_all_pairs(spark, documents, rng, node_limit):
    rows = corpus(rng, 40, 5) + [(10_000 + i, "the same text " * 3) for i in range(30)]
    found = neardup.near_duplicates(documents(rows), width=4, node_limit=node_limit).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_large_group_of_near_copies_stays_whole(spark, documents, rng):
    """Most copies resemble each other, so no token splits them into small nodes."""
    rows = corpus(rng, 1, 200) + [(1000 + i, text) for i, text in corpus(rng, 20, 1)]
    found = neardup.near_duplicates(documents(rows), width=4, node_limit=70).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, 4, 80)


def test_similar_texts_with_unlike_sketches(spark, documents, rng):
    """About one in a thousand pairs at the threshold agrees in 40 places of the sketch or fewer."""
    while True:
        words = [f"w{rng.randrange(10**9)}" for _ in range(100)]
        texts = [" ".join(words[:90]), " ".join(words[:80] + words[90:])]
        one, other = (neardup.sketch(shingle_set(text, 1)) for text in texts)
        if (one == other).sum() <= 40:
            break
    found = neardup.near_duplicates(documents(enumerate(texts)), width=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 0}


def test_odd_rows(spark, documents):
    docs = documents([(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (9, "ONE"), (None, "one")])
    found = {tuple(r) for r in neardup.near_duplicates(docs).collect()}
    assert found == {(5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True), (8, 1, 8, True), (9, 1, 8, False)}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {r.id: r.component for r in found.collect()} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 400)}
