"""Byte-pair encoding of whole texts with batched numpy merges, and decoding.

The symbols of many words lie in one flat array.  A round looks up the rank of
every neighbouring pair by binary search over the sorted pair keys and merges
each word's lowest-ranked pair.  Words without any pair left drop out.  Each
distinct word is encoded once; texts are put together from their words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

KEPT_WORDS = 300_000
NO_RANK = np.int64(2**62)

BLANKS = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
NON_BLANK = re.compile(f"[^{BLANKS}]+")
# str.split() also splits at these, which are not white space in Unicode.
SEPARATORS = re.compile("[\\x1c-\\x1f]")

# A text's ids in decimal, its tokens (both joined by one space), and their number.
Entry = tuple[str, str, int]


def joined_entry(parts: list[Entry]) -> Entry:
    return " ".join([part[0] for part in parts]), " ".join([part[1] for part in parts]), sum([part[2] for part in parts])


class WordBpe:
    """A tokenizer file whose words end at white space and carry an end-of-word suffix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or settings["decoder"] or model["byte_fallback"]:
            raise ValueError(f"{path} is not a BPE tokenizer with word ends and plain decoding")
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        vocabulary = model["vocab"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {number: token for token, number in vocabulary.items()}
        self.names = pa.array([names.get(number) for number in range(max(names) + 1)])
        self.numbers = pa.array(map(str, range(len(self.names))), pa.string())

        letters = [token for token in vocabulary if len(token) == 1]
        size = 1 + max(map(ord, letters))
        self.inner, self.last = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for letter in letters:
            self.inner[ord(letter)] = vocabulary[letter]
            self.last[ord(letter)] = vocabulary[letter + self.suffix]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[self.rank]
        self.words: dict[str, Entry] = {}

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given in the byte alphabet of the vocabulary, one word after the other, and how many each has."""
        sizes = np.array([len(word) for word in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, owner = self.inner[letters], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[letters[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols << 32
            key[:-1] |= symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            inside = np.append(owner[1:] == owner[:-1], False)
            rank = np.where(inside & (self.keys[at] == key), self.rank[at], NO_RANK)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            open_ = lowest < NO_RANK
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
            chosen = open_ & (rank == lowest)
            # In a run like "aaaa" every second pair merges, from the left.
            place = np.arange(len(symbols))
            before = np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= (place - before) % 2 == 1
            symbols[chosen] = self.merged[at[chosen]]
            stay = open_ & ~np.append(False, chosen[:-1])
            symbols, owner = symbols[stay], owner[stay]
        owner, symbols = (np.concatenate(part) for part in zip(*done))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _entries(self, words: list[str]) -> list[Entry]:
        """Entries of words given in the byte alphabet of the vocabulary."""
        ids, counts = self.merge(words)
        bounds = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        joined = (pc.binary_join(pa.ListArray.from_arrays(bounds, names.take(pa.array(ids))), " ").to_pylist() for names in (self.numbers, self.names))
        return list(zip(*joined, counts.tolist()))

    def _plain_entries(self, chunks: list[str]) -> list[Entry]:
        """Entries of texts without white space or special tokens."""
        text = self.normalizer.normalize_str(" ".join(chunks))
        starts = np.cumsum([0, *[len(chunk) + 1 for chunk in text.split(" ")]])
        pieces = self.pre_tokenizer.pre_tokenize_str(text)
        if not pieces:
            return [joined_entry([]) for _ in chunks]
        words, spans = zip(*pieces)
        distinct = list(dict.fromkeys(words))
        known = dict(zip(distinct, self._entries(distinct)))
        found = list(map(known.__getitem__, words))
        bounds = np.searchsorted([start for start, _ in spans], starts).tolist()
        return [found[a] if b - a == 1 else joined_entry(found[a:b]) for a, b in zip(bounds, bounds[1:])]

    def learn(self, chunks: list[str]) -> None:
        """Encode new stretches of non-blank text and remember their entries."""
        special = [chunk for chunk in chunks if self.special_pattern and self.special_pattern.search(chunk)]
        parts = {chunk: self.special_pattern.split(chunk) for chunk in special}
        plain = list(dict.fromkeys([chunk for chunk in chunks if chunk not in parts] + [part for split in parts.values() for part in split[::2] if part]))
        known = dict(zip(plain, self._plain_entries(plain))) if plain else {}
        for name, number in self.special.items():
            known[name] = (str(number), name, 1)
        self.words.update((chunk, known[chunk]) for chunk in chunks if chunk not in parts)
        self.words.update((chunk, joined_entry([known[part] for part in split if part])) for chunk, split in parts.items())

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """(number of ids, ids in decimal joined by one space, decoded text) of each text."""
        split = [NON_BLANK.findall(text) if SEPARATORS.search(text) else text.split() for text in texts]
        new = {chunk for chunks in split for chunk in chunks if chunk not in self.words}
        if len(self.words) + len(new) > KEPT_WORDS:
            # Frequent words stay, as these texts hold them too.
            self.words = {chunk: self.words[chunk] for chunks in split for chunk in chunks if chunk in self.words}
        if new:
            self.learn(list(new))
        for chunks in split:
            found = [self.words[chunk] for chunk in chunks]
            ids, decoded, count = joined_entry(found)
            yield count, ids, decoded


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per row of ``docs``: the id, ``n_tokens``, ``ids`` (decimal,
    joined by one space) and ``decoded``.  A null text counts as empty and has
    no tokens.  Repeated rows and null ids give a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_bpe(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                encoded = list(tokenizer.encode([text or "" for text in part.column(1).to_pylist()]))
                counts, ids, decoded = zip(*encoded)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                    ["id", "n_tokens", "ids", "decoded"],
                )

    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, n_tokens long, ids string, decoded string").withColumnRenamed("id", id_column)
