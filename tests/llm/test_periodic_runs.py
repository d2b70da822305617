"""Runs against trying every period at every word."""

from __future__ import annotations

import random
import time

from flightlab.llm import periodic_runs as PR


def _runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_a_search_over_all_periods():
    r = random.Random(4)
    for _ in range(4000):
        words = [b"%d" % r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(50))]
        if r.random() < 0.6:
            phrase, at = [b"%d" % r.randrange(4) for _ in range(r.randrange(1, 8))], r.randrange(len(words) + 1)
            words[at:at] = (phrase * 9)[:r.randrange(len(phrase) * 8 + 1)]
        assert PR.find_runs(words) == _runs(words)


def test_long_texts_take_near_linear_time():
    begin = time.process_time()
    assert PR.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert PR.find_runs([b"%d" % (i % 9) for i in range(200_000)]) == [(0, 200_000, 9)]
    # One phrase before ever new words: each pair of its copies differs on both sides, but none is close enough.
    assert PR.find_runs([w for i in range(30_000) for w in (b"five", b"words", b"that", b"come", b"again", b"%d" % i)]) == []
    assert time.process_time() - begin < 60


def test_documents_keep_one_period(spark):
    song = "la " * 9
    rows = [(1, f"first {song}end  here\n{'tick tock ' * 4}", "x"), (2, "no repeats", "x"), (3, None, "x"), (4, "", "x"),
            (None, song, "x"), (2, "no repeats", "x"), (5, "é\u00a0è " * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((tuple(r) for r in PR.collapse_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, [(1, 9, 1), (12, 8, 2)], (1, 9, 1), "first la end here tick tock"), (2, [], None, "no repeats"),
        (2, [], None, "no repeats"), (3, [], None, ""), (4, [], None, ""), (None, [(0, 9, 1)], (0, 9, 1), "la"),
        (5, [(0, 6, 1)], (0, 6, 1), "é\u00a0è")], key=repr)
    digests = PR.run_digests(docs).where("doc_id = 1").first()
    assert digests[:6] == (1, 2, 1, 9, 1, 9000) and PR.run_digests(docs.limit(0)).count() == 0
