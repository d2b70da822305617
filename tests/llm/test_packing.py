"""Packing: exact token ids, whole coverage, dense offsets, little padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from flightlab.llm.packing import LevelArray, WordTokenizer, pack_documents, pack_task

ODD_TEXTS = [
    "", " ", "\n\n", "Plain words, and more.", "don't we'll 'tis o'clock's", "ÉCOLE école école ÀÉ!!", "x1y2 3.14 a-b_c",
    "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>", "tab\tand\x0bothers\x1c\x85here too", "ΟΔΟΣ ὀδός", "日本語 です。", "naïve??? wow!!! (yes)",
    "KK ſ İi ǅ", "a" * 5000, "word " * 3000, "it'S 'S''s ,'re", "á, b̈.", "half.stop,then; 'quoted'",
]


def test_ids_equal_the_tokenizers_own(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    mine, theirs = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ODD_TEXTS * 2:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(mine(text.encode()), "<u4").tolist() == want, text[:40]


def test_every_letter_before_a_mark_has_the_tokenizers_ids(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    own, fast = Tokenizer.from_file(path), WordTokenizer(path)
    letters = [c for c in map(chr, range(0x20000)) if c.isalpha() and not 0xAC00 <= ord(c) < 0xD7A4]
    for text in (f"{c}." for c in letters):
        assert np.frombuffer(fast(text.encode()), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_a_full_word_memory_changes_no_id(tokenizers, monkeypatch):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    monkeypatch.setattr(WordTokenizer, "MEMORY", 3)
    small, theirs = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ["one two, three", "four five six", "two, seven", "one eight nine", *ODD_TEXTS] * 2:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(small(text.encode()), "<u4").tolist() == want, text[:40]
    longest = max(len(set(t.split(" "))) for t in ODD_TEXTS)
    assert len(small.known) + len(small.older) <= 2 * (3 + 3 * longest)


def test_every_id_lies_in_one_piece_and_offsets_are_dense(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(100, None, "x"), (None, "no id", "x"), (7, ODD_TEXTS[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)
    pieces = pack_documents(docs, path, window=64).toPandas()
    own = Tokenizer.from_file(path)
    for doc_id, text in ((13, ODD_TEXTS[13]), (14, ODD_TEXTS[14]), (100, "")):
        ids = np.array([*own.encode(text, add_special_tokens=False).ids, 1], "<u4")
        mine = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
        assert (mine.start == mine.length.cumsum() - mine.length).all()
        for p in mine.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    pieces = pieces.sort_values(["sequence_id", "offset"])
    fill = pieces.groupby("sequence_id").length
    assert (fill.cumsum() - pieces.length == pieces.offset).all()
    assert fill.sum().max() <= 64 and (fill.sum() < 64).sum() <= 1


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0


def test_level_is_the_one_with_the_smallest_sum_of_squares():
    r = np.random.default_rng(0)
    levels = LevelArray(20)
    for size in r.integers(1, 20, 300):
        before = levels.counts[:20].copy()

        def after(level):
            n = before.copy()
            if level:
                n[level] -= 1
            if level + size < 20:
                n[level + size] += 1
            return (n[1:] ** 2).sum()

        choices = {h: after(h) for h in range(20 - size + 1) if h == 0 or before[h] > 0}
        _, level = levels.place(int(size))
        assert choices[level] == min(choices.values())


def test_a_task_leaves_one_sequence_open():
    r = np.random.default_rng(1)
    docs = [(i, bytes(4 * int(n))) for i, n in enumerate(r.integers(1, 900, 400))]
    pieces = list(pack_task(iter(docs), 256))
    fill = np.bincount([p[5] for p in pieces], [p[2] for p in pieces])
    assert sum(p[2] for p in pieces) == sum(len(b) // 4 for _, b in docs)
    assert (fill < 256).sum() <= 1
