import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import bpe, packing

ODD_TEXTS = [
    "", None, " ", "Hello, WÖRLD's   12 aaaaaaaaa", "a\x1cb\x85c　d​e", "x<|endoftext|>y <|startoftext|>", "İstanbul ΟΔΟΣ ǅ ß",
    "é ẹ́ ́x", "line\n\nnext \n  tab\t ", "it's we'LL 'tis", "漢字かな交じり文 🙂🙂👩‍👩‍👧 ﻿", "\x00\x01", "ab" * 3000, "!?!?!?---___",
]


def random_texts(rng, count):
    letters = "aabcdeéßZ'0 9\n\t .,<|>́漢🙂"
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(count)]


def test_encoding_equals_the_library(spark, documents, rng, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(rng, 500)
    found = bpe.encode_documents(documents(enumerate(texts)), path).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids)) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(documents([]), path).count() == 0


def test_best_fit():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


@pytest.mark.parametrize("group_items", [200_000, 20])
def test_packed_pieces_hold_every_document(spark, documents, rng, tokenizer_dir, group_items):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(rng, 300)
    found = packing.pack_documents(documents(enumerate(texts)), path, length=64, group_items=group_items).collect()
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1) and sum(r.length for r in own) == len(ids)
        assert len(own) == -(-len(ids) // 64)
        for r in own:
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    least = -(-sum(r.length for r in found) // 64)
    assert len(sequences) <= least * (1.02 if group_items > 300 else 1.06) + 1


def test_frequent_words_are_encoded_once(tokenizer_dir, monkeypatch):
    tokenizer, learnt = bpe.WordBpe(os.path.join(tokenizer_dir, "word_bpe_49k.json")), []
    learn = tokenizer.learn
    monkeypatch.setattr(tokenizer, "learn", lambda chunks: (learnt.extend(chunks), learn(chunks)))
    monkeypatch.setattr(bpe, "KEPT_WORDS", 3)
    for word in ("one", "two", "three", "four"):
        assert next(tokenizer.encode([f"the {word}"]))[2] == f"the</w> {word}</w>"
    assert sorted(learnt) == ["four", "one", "the", "three", "two"]
