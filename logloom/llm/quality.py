"""Text quality from weak labels: no hand-labelled texts are needed.

Several rough heuristics vote on every text, or abstain.  Expectation
maximisation estimates how reliable each heuristic is from how the votes of
all texts agree, and gives each vote pattern a probability of good quality.
These probabilities are the training labels of a linear scorer on hashed word
shapes, which then scores every text, also where the heuristics abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch

GOOD, BAD, ABSTAIN = 1, 0, 2
FEATURES = 1_024
# Texts that train the scorer, a sample by hashed id.  Votes come from all texts.
TRAINING_TEXTS = 10_000
KEPT_WORDS = 100_000
# Yes-or-no facts about a word, beside its shape.
FLAGS = 5

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is was that for it with as on be at by this from or an are "
    "der die das und ist von den mit ein eine nicht auf dem für im zu des sich "
    "le la les de des et est un une que qui dans pour sur pas par du en au avec "
    "el los las y del por con se una para como no su al lo más o".split()
)
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
SYMBOL = re.compile(r"[^\w\s.,;:?'\"()\-–—¿¡«»„“”‘’…/]")


def word_facts(word: str) -> tuple[int, int, int, int, int, int]:
    """Hashed shape, and whether the word is all capitals, has odd symbols, is a function word, ends a sentence, has no letter."""
    shape = LETTERS.sub(lambda m: "A" if m.group().isupper() else "Aa" if m.group()[0].isupper() else "a", word)
    shape = DIGITS.sub("9", shape)[:12]
    bare = word.lower().strip(".,;:!?\"'()|")
    letters = LETTERS.search(word)
    return (
        2 + zlib.crc32(shape.encode()) % (FEATURES - 2),
        len(word) > 1 and word.isupper(),
        SYMBOL.search(word) is not None,
        bare in FUNCTION_WORDS,
        word[-1] in ".!?",
        letters is None,
    )


def vote(share: float, good_below: float, bad_from: float) -> int:
    return GOOD if share < good_below else BAD if share >= bad_from else ABSTAIN


class Reader:
    """Votes and features of texts; facts about words are remembered, packed into one number a word."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def read(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Vote pattern, and the hashed features with their shares."""
        words = (text or "").split()
        if not words:
            return 0, np.array([0]), np.array([1.0])
        known = self.known
        for word in set(words).difference(known):
            shape, *flags = word_facts(word)
            known[word] = shape << FLAGS | sum(flag << place for place, flag in enumerate(flags))
        codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        if len(known) > KEPT_WORDS:
            known.clear()
        count = len(words)
        repeats = sum(map(str.__eq__, words, words[1:])) / count
        capitals, symbols, function_words, ends, wordless = [(codes >> place & 1).mean() for place in range(FLAGS)]
        votes = [
            vote(repeats, 0.05, 0.2),
            vote(capitals, 0.2, 0.4),
            vote(symbols, 0.1, 0.3),
            vote(wordless, 0.1, 0.25),
            vote(1 - function_words, 0.9, 0.97) if count >= 20 else ABSTAIN,
            vote(1 - ends, 0.98, 0.995) if count >= 20 else ABSTAIN,
            vote(1 - len(set(words)) / count, 0.6, 0.9) if count < 2000 else ABSTAIN,
        ]
        pattern = 0
        for each in votes:
            pattern = 3 * pattern + each
        shapes, counts = np.unique(codes >> FLAGS, return_counts=True)
        return pattern, np.append(shapes, 1), np.append(counts / count, repeats)


LABELLERS = 7


def pattern_votes(patterns: np.ndarray) -> np.ndarray:
    return np.stack([patterns // 3**place % 3 for place in reversed(range(LABELLERS))], axis=1)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good quality for each vote pattern, by expectation maximisation.

    A labeller's votes are taken as independent given the true quality.
    """
    votes = np.eye(3)[pattern_votes(patterns)]  # pattern, labeller, vote
    good, bad = votes[:, :, GOOD].sum(axis=1), votes[:, :, BAD].sum(axis=1)
    # One clear objection weighs more than several approvals to begin with.
    belief = np.where(bad > 0, 0.1, np.where(good > 0, 0.9, 0.5))
    for _ in range(rounds):
        logs = []
        for weight in (counts * belief, counts * (1 - belief)):
            chances = np.einsum("p,plv->lv", weight, votes) + 1.0
            chances /= chances.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1.0) + np.einsum("plv,lv->p", votes, np.log(chances)))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def fit_scorer(features: np.ndarray, belief: np.ndarray, rounds: int = 400, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression; the feature at 0 also serves as the constant."""
    # Most hashed shapes never occur; their weights stay 0.
    used = features.any(axis=0)
    result, features = np.zeros(len(used)), features[:, used]
    weights, speed = np.zeros(features.shape[1]), np.zeros(features.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(features @ weights.astype(features.dtype)))) - belief
        speed = 0.9 * speed - rate * (features.T @ error.astype(features.dtype) / len(features) + decay * weights)
        weights = weights + speed
    result[used] = weights
    return result


def dense(indices: list, shares: list, kind: type = np.float64) -> np.ndarray:
    """Rows of square-rooted shares, which keeps rare shapes visible."""
    rows = np.zeros((len(indices), FEATURES), kind)
    owner = np.repeat(np.arange(len(indices)), [len(i) for i in indices])
    if len(owner):
        rows[owner, np.concatenate(indices)] = np.sqrt(np.concatenate(shares))
    rows[:, 0] += 1
    return rows


def _first_places(hashed: DataFrame, total: int, count: int) -> pd.DataFrame:
    """The ``count`` rows that come first by the hash ``place``.

    Only rows below a bound that leaves somewhat more than ``count`` are
    sorted, so the parts of a large table do not each send that many.
    """
    bound = -(2**63) + int(2**64 * min(1.0, 1.2 * count / total))
    order = ["place", "pattern"]
    first = hashed.where(F.col("place") < min(bound, 2**63 - 1)).orderBy(*order).limit(count).toPandas()
    # Many rows may share one hash, for example without ids.
    return first if len(first) == min(count, total) else hashed.orderBy(*order).limit(count).toPandas()


def score_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5, training_texts: int = TRAINING_TEXTS
) -> DataFrame:
    """Score every whole text: the id, ``quality`` (0 to 1) and ``kept`` (``quality`` reaches ``threshold``).

    One row per row of ``docs``; null ids and repeated rows are scored like any
    others.  A text without words (null, empty, blank) has quality 0.  The
    scorer trains on at most ``training_texts`` texts, chosen by hashed id;
    the labellers' reliability comes from all texts.
    """
    scratch = Scratch(docs.sparkSession, "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                patterns, indices, shares = zip(*map(reader.read, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(patterns, pa.int32()), pa.array(indices, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                    ["id", "pattern", "indices", "shares"],
                )

    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    facts = scratch.save(source.mapInArrow(read, f"id {id_type}, pattern int, indices array<int>, shares array<float>"))

    # At most 3 ** LABELLERS patterns exist, however many texts there are.
    worded = facts.where("shares[0] < 1 or indices[0] > 0")
    patterns = worded.groupBy("pattern").count().orderBy("pattern").toPandas()
    weights = np.zeros(FEATURES)
    if len(patterns):
        belief = fit_labellers(patterns["pattern"].to_numpy(), patterns["count"].to_numpy())
        # The id can be a whole row, so only its hash is sorted.
        hashed = worded.select(F.xxhash64("id").alias("place"), "pattern", "indices", "shares")
        sample = _first_places(hashed, int(patterns["count"].sum()), training_texts)
        labels = belief[np.searchsorted(patterns["pattern"].to_numpy(), sample["pattern"].to_numpy())]
        # Half the precision takes half of the driver's memory.
        weights = fit_scorer(dense(list(sample["indices"]), list(sample["shares"]), np.float32), labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                indices, shares = (part.column(i).to_pylist() for i in (1, 2))
                quality = 1 / (1 + np.exp(-dense(indices, shares) @ weights))
                quality[[i[0] == 0 for i in indices]] = 0
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(quality)], ["id", "quality"])

    scored = facts.select("id", "indices", "shares").mapInArrow(score, f"id {id_type}, quality double")
    return scored.select(F.col("id").alias(id_column), "quality", (F.col("quality") >= threshold).alias("kept"))
