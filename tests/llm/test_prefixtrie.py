"""The trie of conversation beginnings against one built in memory.  All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from logloom.llm import prefixtrie
from logloom.llm.prefixtrie import number_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie_in_memory(rows, more=()):
    turns = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    ends = {p: ",".join(str(c) for c in found if paths[c] == p) for p, found in members.items()}
    return sorted(
        (
            (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children.get(p, ())), leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
            for p, m in members.items()
        ),
        key=str,
    )


@pytest.fixture
def build(spark):
    def rows(turns, more=()):
        frame = spark.createDataFrame([(*t, "x", 0) for t in turns], "conv_id long, turn long, role string, text string, name string, depth int")
        ids = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
        return sorted(map(tuple, prefix_trie(frame, ids).select(*COLUMNS).collect()), key=str)

    return rows


def test_equals_trie_in_memory(build, rng, monkeypatch):
    monkeypatch.setattr(prefixtrie, "END_BLOCK", 7)
    monkeypatch.setattr(prefixtrie, "TURN_BLOCK", 5)
    turns = [(c, t, rng.choice(["a", "b"]), rng.choice(["", "é", "long text"])) for c in range(40) for t in range(rng.randint(1, 6))]
    turns += [(c, t, "a", "same") for c in range(50, 75) for t in range(9)]
    turns += [(80, t, "a", "same") for t in range(37)] + [(81, None, None, None), (81, 4, "a", None), (None, 1, "a", "b"), (82, 3, "b", "x"), (82, 3, "a", "y")]
    rng.shuffle(turns)
    assert build(turns, [3, 90, 91]) == trie_in_memory(turns, [90, 91])


def test_without_turns(build):
    assert build([]) == []
    assert build([], [4, 5]) == trie_in_memory([], [4, 5])
    assert build([(7, 0, "a", "b")]) == trie_in_memory([(7, 0, "a", "b")])


def test_places_follow_turns(spark):
    rows = [(1, t, "r", str(t)) for t in (5_000, 3, None, 1_023, 1_024)]
    found = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r.text for r in sorted(found.collect(), key=lambda r: r.place)] == ["None", "3", "1023", "1024", "5000"]
    assert sorted(r.place for r in found.collect()) == [0, 1, 2, 3, 4]
