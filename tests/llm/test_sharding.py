import itertools
import zlib

import pytest
from pyspark.sql import functions as F

from logloom.llm import sharding


def needed(sizes, capacity):
    shards, filled = 1, 0
    for size in sizes:
        shards, filled = (shards + 1, size) if filled + size > capacity else (shards, filled + size)
    return shards


def test_capacity_is_the_smallest_possible(spark, rng):
    rows = [(i, [rng.choice([1, 3, 10, 50]) for _ in range(rng.randrange(1, 12))]) for i in range(60)]
    sizes = spark.createDataFrame(rows, "i int, sizes array<bigint>").withColumns(
        {"total": F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"), "largest": F.array_max("sizes")}
    )
    capacity = sharding.smallest_capacity(F.col("sizes"), F.col("total"), F.col("largest"), 4)
    for r in sizes.select("sizes", capacity.alias("capacity")).collect():
        borders = itertools.combinations_with_replacement(range(len(r.sizes) + 1), 3)
        best = min(max(sum(r.sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(r.sizes)))) for cuts in borders)
        assert r.capacity == best and needed(r.sizes, best) <= 4


@pytest.mark.parametrize("copies", [1, 400])
def test_shards(spark, documents, rng, copies):
    rows = [(i, "é" * rng.randrange(200)) for i in range(600)] + [(1000 + i, "same text") for i in range(copies)]
    rows += [(2000, None), (2001, ""), (None, "no id"), (2001, "")]
    found = sharding.shard_by_bytes(documents(rows), 8).collect()
    texts = {i: (text or "").encode() for i, text in rows}
    assert len(found) == len(rows)
    shards, homes = {}, {}
    for r in found:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
        shards.setdefault(r.shard, []).append(r)
        assert homes.setdefault(texts[r.doc_id], r.shard) == r.shard
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    mean = sum(r.size for r in found) / 8
    largest = max(sum(r.size for r in found if texts[r.doc_id] == text) for text in homes)
    totals = [sum(r.size for r in own) for own in shards.values()]
    assert len(totals) == 8 and max(totals) <= max(1.02 * mean, largest)
    assert sharding.shard_by_bytes(documents([]), 8).count() == 0
