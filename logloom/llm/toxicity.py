"""Toxic texts, found by their words.

Good prose can still insult, so shapes and shares of words say nothing here.
A logistic regression on the words of a text, and on how they begin, learns
from labelled texts.  Beginnings catch inflected forms that no labelled text
holds.  A penalty on absolute weights leaves all but the telling features
without any weight, so a long text is not suspect for its many other words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# Labelled texts that train the scorer, a sample by hashed id.
TRAINING_TEXTS = 5_000
# A feature in fewer training texts has no weight.
LEAST_TEXTS = 3
# Lengths of the beginnings of words.
BEGINNINGS = range(4, 9)
KEPT_WORDS = 100_000

WORD = re.compile(r"[^\W\d_]+")


class Scorer(NamedTuple):
    """Weights of hashed features; those left out are 0."""

    weights: dict[int, float]
    constant: float


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its beginnings."""
    parts = [word, *(f"{word[:length]}*" for length in BEGINNINGS if len(word) >= length)]
    return [zlib.crc32(part.encode()) - 2**31 for part in parts]


def fit_scorer(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 200, penalty: float = 5e-4) -> Scorer:
    """Fit on the distinct features of each text, by accelerated proximal descent.

    Unless there are texts of both kinds, nothing can be learnt and no text is toxic.
    """
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0, 1):
        return Scorer({}, -50.0)
    count = len(texts)
    names, found = np.unique(np.concatenate(texts), return_counts=True)
    names, found = names[found >= LEAST_TEXTS], found[found >= LEAST_TEXTS]
    if not len(names):
        return Scorer({}, float(np.log(share / (1 - share))))
    # Text by text, so that most features, which are rare, take no room here.
    places = []
    for features in texts:
        at = np.minimum(np.searchsorted(names, features), len(names) - 1)
        places.append(at[names[at] == features].astype(np.int32))
    owner = np.repeat(np.arange(count, dtype=np.int32), list(map(len, places)))
    place = np.concatenate(places)
    # The penalty holds features at 0 that are about as frequent in toxic texts as elsewhere.
    excess = np.abs(np.bincount(place[toxic[owner] == 1], minlength=len(names)) - share * found)
    used = excess > penalty * count
    entries = used[place]
    owner, place, names = owner[entries], (np.cumsum(used, dtype=np.int32) - 1)[place[entries]], names[used]
    # Frequent features would slow the descent for all others.
    scale = 1 / np.sqrt(found[used])

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.bincount(owner, (scale * weights)[place], count)

    def slopes(errors: np.ndarray) -> np.ndarray:
        return scale * np.bincount(place, errors[owner], len(names))

    # The largest curvature of the loss, by power iteration.
    probe, size = np.ones(len(names)), 0.0
    for _ in range(20):
        probe = slopes(scores(probe))
        size = np.linalg.norm(probe)
        probe = probe / max(size, 1e-9)
    rate = 4 / (size + count)
    weights = ahead = np.zeros(len(names))
    constant = constant_ahead = np.log(share / (1 - share))
    step = 1.0
    for _ in range(rounds):
        errors = 1 / (1 + np.exp(-np.clip(scores(ahead) + constant_ahead, -50, 50))) - toxic
        moved = ahead - rate * slopes(errors)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty * count * scale, 0)
        new_constant = constant_ahead - rate * errors.sum()
        next_step = (1 + np.sqrt(1 + 4 * step**2)) / 2
        pull = (step - 1) / next_step
        ahead, constant_ahead = new + pull * (new - weights), new_constant + pull * (new_constant - constant)
        weights, constant, step = new, new_constant, next_step
    telling = weights != 0
    return Scorer(dict(zip(names[telling].tolist(), (scale * weights)[telling].tolist())), float(constant))


def learn(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_texts: int = TRAINING_TEXTS
) -> Scorer:
    """A scorer trained on whole texts of ``docs`` for which ``labels`` has ``toxic`` 0 or 1.

    At most ``training_texts`` labelled texts are read, chosen by hashed id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [list({f for word in words_of(text) for f in word_features(word)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.int32()))], ["toxic", "features"])

    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("double").alias("toxic"))
    ids = docs.select(F.col(id_column).alias("id")).distinct()
    chosen = known.join(ids, "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(training_texts)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    sample = texts.select("toxic", "text").mapInArrow(read, "toxic double, features array<int>").limit(training_texts).toPandas()
    return fit_scorer(list(sample["features"]), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, scorer: Scorer, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole text; a text without words is not toxic."""
    place = docs.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = scorer
        known: dict[str, dict[int, float] | None] = {}
        for batch in batches:
            found = []
            # Few texts at a time are held as Python strings.
            parts = (batch.column(place).slice(at, 500).to_pylist() for at in range(0, batch.num_rows, 500))
            for text in chain.from_iterable(parts):
                words = words_of(text)
                for word in words.difference(known):
                    known[word] = {f: weights[f] for f in word_features(word) if f in weights} or None
                features: dict[int, float] = {}
                for telling in filter(None, map(known.__getitem__, words)):
                    features |= telling
                found.append(sum(features.values()) + constant if words else -50.0)
                if len(known) > KEPT_WORDS:
                    known.clear()
            toxicity = 1 / (1 + np.exp(-np.clip(np.array(found, float), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(toxicity)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema, *StructType().add("toxicity", DoubleType())]))
