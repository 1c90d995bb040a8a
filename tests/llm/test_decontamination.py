"""Benchmark text in documents, against a plain search.  All texts are made up for the tests."""

import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from logloom.llm.decontamination import find_benchmark_text, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items, width):
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(width, len(found))
        for start in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[start : start + size]), set()).add(item)
    rows = []
    for doc, text in docs:
        found, hit, named = words(text), set(), set()
        for window, ids in windows.items():
            for start in range(len(found) - len(window) + 1):
                if tuple(found[start : start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    named.update(str(i) for i in ids if i is not None)
        rows.append((doc, len(found), len(hit), sorted(named)))
    return sorted(rows, key=str)


def found_rows(docs, benchmark, width):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_benchmark_text(docs, benchmark, width).collect()), key=str)


@pytest.fixture(scope="module")
def benchmark(spark):
    def make(rows):
        return spark.createDataFrame(rows, "item_id long, text string")

    return make


def test_equals_plain_search(documents, benchmark, rng):
    pool = ["ab", "Ba", "É1", "é1", "x'y", "don", "7"]
    text = lambda n: " ".join(rng.choices(pool, k=n))
    docs = [(n, text(rng.randint(0, 60))) for n in range(60)]
    docs += [(3, text(40)), (None, text(40)), (None, None), (5, docs[5][1]), (70, ""), (71, "?! ,"), (72, text(3_000))]
    items = [(n, text(rng.choice([1, 2, 3, 4, 5, 6, 9]))) for n in range(1, 12)] + [(2, text(4)), (None, text(5)), (20, None), (21, "..")]
    assert found_rows(documents(docs), benchmark(items), 4) == plain_search(docs, items, 4)


def test_large_benchmarks_take_several_scans(documents, benchmark, monkeypatch):
    monkeypatch.setattr("logloom.llm.decontamination.BROADCAST_BYTES", 300)
    docs = [(1, "one two three four five six"), (2, "seven eight nine"), (3, "four five six seven")]
    items = [(1, "two three four"), (2, "five six seven"), (10, "eight nine")]
    assert found_rows(documents(docs), benchmark(items), 3) == plain_search(docs, items, 3)


def test_empty_tables(documents, benchmark):
    assert found_rows(documents([]), benchmark([(1, "a b")]), 2) == []
    assert found_rows(documents([(1, "a b")]), benchmark([]), 2) == [(1, 2, 0, [])]


def test_benchmark_text_is_cut_out(documents, benchmark):
    docs = documents(
        [(1, "Keep this, then ONE two-three! And the rest."), (2, "one two three four"), (3, None), (4, "nothing here\n"), (4, "one two three and much, much more")]
    )
    cleaned = without_benchmark_text(docs, benchmark([(1, "one two three")]), width=3)
    assert cleaned.columns == docs.columns
    texts = sorted((r.doc_id, r.text or "") for r in cleaned.collect())
    assert texts == [(1, "Keep this, then! And the rest."), (3, ""), (4, " and much, much more"), (4, "nothing here\n")]


def test_no_python_on_the_executors(documents, benchmark):
    plan = find_benchmark_text(documents([(1, "a b c")]), benchmark([(1, "a b")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
