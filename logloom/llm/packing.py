"""Best-fit packing of tokenized texts into sequences of fixed length.

Groups of pieces are packed on their own, longest first, each into the
sequence where it leaves the least room.  Two sequences of one group never fit
into one, so at most one of them is half empty, and later merging can save at
most about one sequence per group.  Each group therefore settles all but its
emptiest sequences.  Those few are items of the next round, which packs the
leftovers of several groups together, and so on up a tree to a single group.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.sources.scratch import Scratch, tasks_for

GROUP_ITEMS = 200_000
# Groups that one merge joins, and sequences that each of them hands on.
FAN_IN = 16
# Words whose ids a Python worker keeps.
KEPT_WORDS = 400_000

# A space with a non-blank character on both sides always starts a token of a
# byte-level tokenizer, so texts can be cut there and words looked up.
ODD_BLANKS = re.compile(r"\s | \s")
CUT = re.compile(r"(?<=\S)(?= \S)")


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Below this character the two libraries agree on what a letter is; above it,
# that depends on their Unicode versions.
OLD_LETTERS = "\u0250"


def quick_encoding(settings: dict) -> tiktoken.Encoding | None:
    """A faster encoder with the ids of a plain byte-level tokenizer file; None if the file asks for more."""
    model, split = settings["model"], settings["pre_tokenizer"]
    numbers = [model["vocab"][a + b] for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
    plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not settings["normalizer"]
    # Ids must follow the order of merges to serve as ranks.
    if not plain or numbers != sorted(numbers) or sys.byteorder != "little":
        return None
    # The file writes printable bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    alphabet = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in settings["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, remembered word by word."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.quick = quick_encoding(settings)

    def _ids(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word: from the quick encoder for plain words, else from the tokenizer itself."""
        plain = [self.quick is not None and max(word, default=" ") < OLD_LETTERS and not any(s in word for s in self.special) for word in words]
        others = [word for word, quick in zip(words, plain) if not quick]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else [])
        for word, quick in zip(words, plain):
            yield self.quick.encode_ordinary(word) if quick else next(encoded).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            if ODD_BLANKS.search(text):
                split.append(CUT.split(text))
            else:
                first, *rest = text.split(" ")
                split.append([first, *[" " + word for word in rest]])
        new = list({word for words in split for word in words if word not in self.known})
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known = {}
            new = list({word for words in split for word in words})
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            for word, ids in zip(some, self._ids(some)):
                self.known[word] = array("I", ids).tobytes()
        return [b"".join([self.known[word] for word in words]) for words in split]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_pieces(ids: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of a document's ids; only the first piece can be short."""
    total = len(ids) // 4
    cuts = [0, *range(total % length or length, total + 1, length)]
    return [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def best_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each item; ``lengths`` come longest first."""
    with_room: list[list[int]] = [[] for _ in range(room + 1)]
    rooms = 0  # bit r is set while a sequence with room r exists
    sequences, offsets, count = [], [], 0
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, sequence, count = room, count, count + 1
        sequences.append(sequence)
        offsets.append(room - left)
        left -= length
        if not with_room[left]:
            rooms |= 1 << left
        with_room[left].append(sequence)
    return sequences, offsets


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every text's ids and ``end_id``, cut to at most ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        tokenizer = word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                encoded = tokenizer.encode([text or "" for text in part.column(1).to_pylist()])
                pieces = [cut_pieces(ids + end, length) for ids in encoded]
                owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
                columns = np.array([piece for p in pieces for piece in p], np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    source = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return source.mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long")


def _pack_groups(items: DataFrame, room: int) -> DataFrame:
    """(item, group, sequence_id, offset) after packing each ``group`` of (item, length) on its own."""

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        sequences, offsets = best_fit(frame["length"].tolist(), room)
        # A sequence is named after its first item, which keeps names unique.
        names = frame["item"].to_numpy()[np.array(offsets) == 0]
        order = np.array(sequences)[np.array(offsets) == 0]
        by_number = np.empty(len(names), np.int64)
        by_number[order] = names
        return pd.DataFrame({"item": frame["item"], "group": key[0], "sequence_id": by_number[sequences], "offset": offsets})

    return items.groupBy("group").applyInPandas(pack, "item long, group long, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Pack all texts into few sequences of at most ``length`` tokens.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty.  Longer documents are cut into pieces of ``length``, of which the
    first may be shorter.  Returns one row per piece: the id, ``piece`` (from
    0), ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (the piece's place in that sequence).
    Repeated rows and null ids are packed like any others.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = tokenized_pieces(docs, tokenizer_path, end_id, length, id_column, text_column)
    pieces = scratch.save(pieces.withColumn("item", F.monotonically_increasing_id()))
    groups = tasks_for(pieces.count(), group_items)
    items = pieces.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
    packed = scratch.save(_pack_groups(items, length))
    lengths = pieces.select("item", "length")
    moves = []
    latest = packed
    while groups > 1:
        fills = latest.join(lengths, "item").groupBy("group", "sequence_id").agg(F.sum("length").alias("length"))
        emptiest = F.row_number().over(Window.partitionBy("group").orderBy("length", "sequence_id"))
        handed_on = fills.withColumn("place", emptiest).where(F.col("place") <= FAN_IN)
        lengths = scratch.save(handed_on.select(F.col("sequence_id").alias("item"), "length", F.floor(F.col("group") / FAN_IN).alias("group")))
        latest = scratch.save(_pack_groups(lengths, length))
        moves.append(latest)
        lengths = lengths.select("item", "length")
        groups = tasks_for(groups, FAN_IN)
    for move in moves:
        # Sequences that a merge put into others take their pieces along.
        into = move.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("into"), F.col("offset").alias("shift"))
        packed = packed.join(into, "sequence_id", "left").select(
            "item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return pieces.join(packed.select("item", "sequence_id", "offset"), "item").select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
