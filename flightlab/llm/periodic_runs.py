"""Stretches of text that repeat themselves back to back, found as maximal pairs.

Two equal stretches that differ in the word before them and in the word after them are a maximal pair.
If they start q words apart and are at least three times as long, they overlap into one run of period q,
complete on both sides, so nothing has to be extended. Such pairs come from the tree of a text's
repeated stretches:

1. Suffixes that share their first words stand together in sorted order. Intervals of suffixes that share
   d words form a tree, walked from the longest shared stretches to the shorter ones.
2. An interval lists its positions in text order, each in the class of the word to its left. When two
   children join, positions of different children and different classes are maximal pairs.
3. Within a third of d, all positions of an interval lie a multiple of one period apart, so each position of
   the smaller child meets only its nearest neighbours in the larger one. That keeps the work near n log n,
   also for a text that is one phrase over and over.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.common import map_slices, utf8, window_hashes

# A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4

# The two copies in a run's maximal pair share at least so many words.
SHARED = min(max(LEAST_WORDS - q, (LEAST_REPEATS - 1) * q) for q in range(1, LEAST_WORDS))


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share SHARED words with another, in sorted order, and how many words each shares
    with the one before it.

    `ids` numbers the words and ends in -1. A suffix's rank is the number of suffixes that sort before all
    those that share its first words. Ranks by h words give those by 2h.
    """
    n = len(ids) - 1
    padded = np.concatenate([ids, np.full(SHARED, -1, ids.dtype)])
    columns = [padded[i:i + n] for i in range(SHARED)]
    order = np.lexsort(columns[::-1])
    new = np.zeros(n, bool)
    for c in columns:
        new[1:] |= np.diff(c[order]) != 0
    new[:1] = True
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = ~new | ~np.append(new[1:], True)
    repeated = active = order[tied]
    levels, shared = [rank], SHARED
    while len(active):
        rank = rank.copy()
        before, then = rank[active], rank[active + shared]
        by = np.lexsort([then, before])
        active, before, then = active[by], before[by], then[by]
        other = np.append(True, np.diff(before) != 0)
        new = other | np.append(True, np.diff(then) != 0)
        at = np.arange(len(active))
        rank[active] = before + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(other, at, 0))
        levels.append(rank)
        active = active[~new | ~np.append(new[1:], True)]
        shared *= 2
    suffixes = repeated[np.argsort(rank[repeated])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for rank in reversed(levels):
        common += np.where(rank[a + common] == rank[b + common], shared, 0)
        shared //= 2
    same = np.ones(len(a), bool)
    for _ in range(SHARED - 1):
        same &= ids[a + common] == ids[b + common]
        common += same
    return suffixes, np.append(0, common)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run, by start and period."""
    hashes = np.sort(window_hashes(words, SHARED))
    if not (hashes[1:] == hashes[:-1]).any():
        return []  # nothing long enough occurs twice
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words] + [-1], np.int32)
    left = [-1, *ids.tolist()]  # the class of each position
    periods: dict[tuple[int, int], int] = {}

    def join(one: list[int], two: list[int], shared: int) -> list[int]:
        small, large = (one, two) if len(one) < len(two) else (two, one)
        found = []
        for x in small:
            at = bisect_left(large, x)
            for y in large[max(at - 1, 0):at + 1]:
                start, apart = min(x, y), abs(x - y)
                if ((LEAST_REPEATS - 1) * apart <= shared and shared + apart >= LEAST_WORDS and left[x] != left[y]):
                    found.append((start, shared + apart))
        for run in found:
            apart = run[1] - shared
            periods[run] = min(periods.get(run, apart), apart)
        for x in small:
            large.insert(bisect_left(large, x), x)
        return large

    here: list[int] = []
    waiting: list[tuple[int, list[int]]] = []  # intervals that may get more children, the longest shared stretch last
    for position, shared in zip(*(c.tolist() for c in _sorted_suffixes(ids))):
        while waiting and waiting[-1][0] >= shared:
            depth, others = waiting.pop()
            here = join(others, here, depth)
            if depth == shared:
                break
        if shared >= SHARED:
            waiting.append((shared, here))
        here = [position]
    while waiting:
        depth, others = waiting.pop()
        here = join(others, here, depth)
    return sorted((start, length, q) for (start, length), q in periods.items())


def _collapse():
    def work(batch: pa.RecordBatch) -> dict:
        columns = {"doc_id": batch.column(0), "runs": [], "strongest": [], "collapsed": []}
        for text in utf8(batch.column(1)):
            words = text.split()
            runs = find_runs(words)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            columns["runs"].append(runs)
            columns["strongest"].append(min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None))
            columns["collapsed"].append(b" ".join(words))
        return columns
    return work


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs, strongest and collapsed of every document.

    `runs` lists start (a word number from 0), length and period in words; `strongest` is the run that
    repeats its period most often, the earliest of equals, or null. `collapsed` is the text with only the first period of each
    run, its words joined by single spaces. Words are runs of anything but ASCII white space and compare
    exactly. A null or empty text has no runs and collapses to ''. Repeated rows and null ids are kept; other
    columns are ignored.
    """
    run = "struct<start: long, length: long, period: long>"
    return map_slices(docs.select("doc_id", "text"),
                      f"doc_id long, runs array<{run}>, strongest {run}, collapsed string", _collapse)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its strongest run, and hashes of all runs and of the collapsed text.

    The hashes show whether two versions of a corpus, or of this job, agree without storing every text again.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.floor(1000 * F.col("strongest.length") / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
