"""Hashed word shingles of texts.

Words are runs of non-blank bytes after lower-casing A-Z; a shingle is a run
of consecutive words.  Both are hashed to 64 bits with numpy, a whole text at
a time.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_INVERSE = pow(int(_BASE), -1, 2**64)
_tables = {"up": _powers(int(_BASE), 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        if n > 1 << 22:  # too long to keep for later texts
            return _powers(int(_BASE), n), _powers(_INVERSE, n)
        _tables.update(up=_powers(int(_BASE), 2 * n), down=_powers(_INVERSE, 2 * n))
    return _tables["up"], _tables["down"]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text or "")
    if len(words) < width:
        if not len(words):
            return words
        words = np.concatenate([words, np.zeros(width - len(words), np.uint64)])
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total = total * _BASE + words[place : place + count]
    return np.unique(_mixed(total))
