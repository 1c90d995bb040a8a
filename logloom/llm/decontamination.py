"""Benchmark text inside training documents, found by broadcast sets of word windows.

A benchmark item is cut into windows of consecutive words; an item with fewer
words is one window.  The distinct windows form a hash set that is broadcast
to the scan of the documents: every document position looks up the hash of the
words that start there, and the words themselves confirm each hit.  Documents
are never shuffled for the search, only their hits are.

A benchmark whose windows exceed ``BROADCAST_BYTES`` is searched in several
scans, each with a set below that size.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch, tasks_for

# Digits, lower-case a-z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; other letters keep their case."""
    # ``lower`` is much faster, and does the same where every character is one byte.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text, in order; null has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def item_windows(benchmark: DataFrame, width: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of all items: ``window`` (its words) and ``items`` (sorted ids, as text)."""
    split = benchmark.select(F.col(id_column).cast("string").alias("item"), words(F.col(text_column)).alias("words"))
    split = split.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1))
    windows = split.select("item", "words", "width", starts.alias("start"))
    windows = windows.select("item", F.slice("words", F.col("start"), F.col("width")).alias("window"))
    return windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    # Rows may share an id, so a hash of the text tells them apart.
    return docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_key"), words(docs[text_column]).alias("words"))


def _hits(keyed: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Where the words of ``keyed`` equal a window: id, text_key, place (from 0), width, items."""
    places = keyed.select("id", "text_key", "words", F.posexplode_outer("words").alias("place", "word")).drop("word")
    if len(widths) == 1:
        places = places.withColumn("width", F.lit(widths[0]))
    else:
        places = places.withColumn("width", F.explode(F.array(*map(F.lit, widths))))
    there = F.slice("words", F.col("place") + 1, F.col("width"))
    known = F.broadcast(windows.withColumn("window_key", F.xxhash64("window")))
    found = places.join(known, (F.xxhash64(there) == F.col("window_key")) & (there == F.col("window")))
    # At a text's end, fewer words than ``width`` are left, which may equal a shorter window.
    return found.select("id", "text_key", "place", F.size("window").alias("width"), "items")


def _merged(places: Column) -> Column:
    """Sorted, non-overlapping ``(start, end)`` stretches of words that windows cover."""

    def add(done: Column, hit: Column) -> Column:
        end = hit["place"] + hit["width"]
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        new = F.struct(hit["place"].alias("start"), end.alias("end"))
        touches = (F.size(done) > 0) & (hit["place"] <= last["end"])
        return F.when(touches, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, new))

    return F.aggregate(F.sort_array(places), F.array().cast("array<struct<start:int,end:int>>"), add)


def _overlaps(docs: DataFrame, benchmark: DataFrame, width: int, id_column: str, text_column: str, scratch: Scratch) -> DataFrame:
    """Per id and text with hits: ``covered`` stretches of words and the ``items`` found."""
    windows = scratch.save(item_windows(benchmark, width).withColumn("width", F.size("window")))
    held = F.octet_length(F.array_join("window", " ")) + F.octet_length(F.array_join("items", " ")) + 100
    by_width = windows.groupBy("width").agg(F.sum(held).alias("bytes")).collect()
    blocks = tasks_for(sum(row["bytes"] for row in by_width), BROADCAST_BYTES)
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    keyed, widths = _keyed(docs, id_column, text_column), sorted(row["width"] for row in by_width) or [width]
    found = [_hits(keyed, windows.where(block == n).select("window", "items"), widths) for n in range(blocks)]
    hits = scratch.save(reduce(DataFrame.union, found))
    covered = hits.groupBy("id", "text_key").agg(_merged(F.collect_set(F.struct("place", "width"))).alias("covered"))
    items = hits.select("id", "text_key", F.explode("items").alias("item")).distinct()
    items = items.groupBy("id", "text_key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    keys = [F.col(f"c.{name}").eqNullSafe(F.col(f"i.{name}")) for name in ("id", "text_key")]
    return scratch.save(covered.alias("c").join(items.alias("i"), keys, "left").select("c.id", "c.text_key", "covered", "items"))


def _words_in(covered: Column) -> Column:
    return F.coalesce(F.aggregate(covered, F.lit(0), lambda n, part: n + part["end"] - part["start"]), F.lit(0)).cast("long")


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How much of each document is benchmark text.

    Words are digits, letters and all characters outside ASCII; only A-Z lose
    their case.  Returns a row per row of ``docs``: the id, ``n_words``,
    ``n_hit`` (words inside a window's occurrence) and ``items`` (ids of the
    items found, as sorted text).  Null and empty texts have no words.  Rows
    that share an id are judged by their own texts.  ``benchmark`` has
    ``item_id`` and ``text``; rows that share an id are one item, and text of
    items without an id is found but not named.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    found = _overlaps(docs, benchmark, width, id_column, text_column, scratch)
    counted = docs.select(id_column, text_column, F.size(words(docs[text_column])).cast("long").alias("n_words"))
    counted = counted.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("key"), "n_words")
    joined = counted.join(found, F.col("doc").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(F.col("doc").alias(id_column), "n_words", _words_in(F.col("covered")).alias("n_hit"), items.alias("items"))


def without_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    drop_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents with benchmark text cut out, each word together with what stands before it.

    A document loses its row if more than ``drop_share`` of its words are
    benchmark text.  All columns and all other texts stay as they are.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    found = _overlaps(docs, benchmark, width, id_column, text_column, scratch).select("id", "text_key", "covered")
    columns = docs.columns
    joined = docs.join(found.select(F.struct("*").alias("_found")), _same_found(docs, id_column, text_column), "left")
    covered = F.col("_found.covered")
    # Each piece is a word with the characters before it; the last one may hold no word.
    pieces = F.regexp_extract_all(docs[text_column], F.lit(r"(?s)[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), F.transform(covered, lambda part: part["end"]))
    ends = F.concat(F.transform(covered, lambda part: part["start"]), F.array(F.size(pieces)))
    kept = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda gap: F.slice(pieces, gap["start"] + 1, gap["end"] - gap["start"]))
    cut = F.when(covered.isNull(), docs[text_column]).otherwise(F.array_join(F.flatten(kept), ""))
    mostly = _words_in(covered) > drop_share * F.size(words(docs[text_column]))
    kept_rows = joined.where(covered.isNull() | ~mostly)
    return kept_rows.select(*[cut.alias(name) if name == text_column else docs[name] for name in columns])


def _same_found(docs: DataFrame, id_column: str, text_column: str) -> Column:
    return docs[id_column].eqNullSafe(F.col("_found.id")) & (F.xxhash64(docs[text_column]) == F.col("_found.text_key"))
