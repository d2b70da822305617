"""Quality verdicts on documents from boosted trees over text statistics.

Hard rules drop very short and very repetitive texts. The others are judged by gradient-
boosted trees, trained in numpy on labelled documents. Trees are complete and stored as flat
node arrays, so a batch of documents descends all of them with a few array look-ups. More
symbols, repeated lines or repeated passages can never raise a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.common import held_out, map_slices, read_table, utf8, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5

# At most so many labelled documents are trained on.
SAMPLE_DOCS = 8_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features and the direction in which each may move the score: -1 only down, 0 either way.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "upper_share": 0, "digit_share": 0, "mark_share": 0, "distinct_share": 0, "line_words": 0}

_SPACE = np.array([9, 10, 11, 12, 13, 32])
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b"!?.,;:-", np.uint8)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice, its first place included."""
    hashes = window_hashes(words, REPEAT_WORDS)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:len(hashes)] += twice
    edge[REPEAT_WORDS:] -= twice
    return int((np.cumsum(edge)[:-1] > 0).sum())


def statistics(text: bytes) -> tuple[tuple, tuple]:
    """COUNTS and FEATURES of one text."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n = len(words)
    chars = int(letters[:128].sum() + letters[192:].sum() - letters[_SPACE].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols, duplicates, repeated = int(letters[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    size = max(chars, 1)
    features = (np.log1p(n), chars / max(n, 1), symbols / size, duplicates / max(len(lines), 1), repeated / max(n, 1),
                letters[65:91].sum() / size, letters[48:58].sum() / size, letters[_MARKS].sum() / size,
                len(set(words)) / max(n, 1), n / max(len(lines), 1))
    return (n, chars, symbols, duplicates, repeated), features


class Trees:
    """Boosted complete trees of one depth: `feature` and `threshold` per inner node, `value` per leaf."""

    def __init__(self, depth: int, base: float):
        self.depth, self.base = depth, base
        self.feature = np.zeros((0, 2 ** depth - 1), np.int64)
        self.threshold = np.zeros((0, 2 ** depth - 1))
        self.value = np.zeros((0, 2 ** depth))

    def add(self, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> None:
        self.feature = np.vstack([self.feature, feature])
        self.threshold = np.vstack([self.threshold, threshold])
        self.value = np.vstack([self.value, value])

    def scores(self, x: np.ndarray, first: int = 0) -> np.ndarray:
        """Summed log-odds of trees from `first` on; the base is added for all trees."""
        tree = np.arange(first, len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.value[tree, node - self.value.shape[1] + 1].sum(axis=1)
        return total + self.base if first == 0 else total


def grow(x: np.ndarray, y: np.ndarray, directions: np.ndarray, count: int = 60, depth: int = 3,
         rate: float = 0.2, bins: int = 32, least: float = 1.0) -> Trees:
    """Fit trees for the log loss with histogram splits.

    A split on a feature with a direction must order its children's values that way, and both
    sides stay on their side of the middle further down, so the whole model is monotonic.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    trees = Trees(depth, float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return trees
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    place = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    score = np.full(len(y), trees.base)
    inner = 2 ** depth - 1
    for _ in range(count):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for at in range(inner):
            here = node == at
            left, right = 2 * at + 1, 2 * at + 2
            low[[left, right]], high[[left, right]] = low[at], high[at]
            best = 1e-6
            for f, direction in enumerate(directions):
                if not len(edges[f]):
                    continue
                g = np.bincount(place[here, f], slope[here], len(edges[f]) + 1)
                h = np.bincount(place[here, f], weight[here], len(edges[f]) + 1)
                gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                vl, vr = (np.clip(a / (b + 1), low[at], high[at]) for a, b in ((gl, hl), (gr, hr)))
                gain = gl * vl - (hl + 1) * vl ** 2 / 2 + gr * vr - (hr + 1) * vr ** 2 / 2
                whole = np.clip(g.sum() / (h.sum() + 1), low[at], high[at])
                gain -= g.sum() * whole - (h.sum() + 1) * whole ** 2 / 2
                gain[(hl < least) | (hr < least) | (direction * (vr - vl) < 0)] = 0
                if (k := int(gain.argmax())) >= 0 and gain[k] > best:
                    best = gain[k]
                    feature[at], threshold[at] = f, edges[f][k]
                    low[[left, right]], high[[left, right]] = low[at], high[at]
                    if direction:
                        middle = (vl[k] + vr[k]) / 2
                        (high if direction > 0 else low)[left] = middle
                        (low if direction > 0 else high)[right] = middle
            node[here] = left + (x[here, feature[at]] > threshold[at])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        trees.add(feature, threshold, rate * np.clip(g / (h + 1), low[inner:], high[inner:]))
        score += trees.scores(x, len(trees.feature) - 1) if len(trees.feature) > 1 else trees.scores(x) - trees.base
    return trees


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees fitted on up to SAMPLE_DOCS labelled documents, picked by hash; a fifth of all ids never enters."""
    picked = (labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch.column(0), "quality": batch.column(2),
                    "features": [list(map(float, statistics(t)[1])) for t in utf8(batch.column(1))]}
        return work

    rows = map_slices(texts.select("doc_id", "text", F.col("quality").cast("int")),
                      "doc_id long, quality int, features array<double>", start).toArrow().sort_by("doc_id")
    x = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return grow(x, rows.column("quality").to_numpy().astype(float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """COUNTS, base_failed, score and kept for every document.

    Null and empty texts have no words and fail the hard rules; repeated rows get equal
    verdicts; other columns than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            counts, features = zip(*map(statistics, utf8(batch.column(1))))
            columns = dict(zip(COUNTS, np.array(counts).T))
            failed = ((columns["n_words"] < MIN_WORDS)
                      | (100 * columns["n_repeat_words"] > MAX_REPEAT_PERCENT * columns["n_words"]))
            score = 1 / (1 + np.exp(-shared.value.scores(np.array(features))))
            return {"doc_id": batch.column(0), **columns, "base_failed": failed, "score": score,
                    "kept": ~failed & (score >= 0.5)}
        return work

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return map_slices(docs.select("doc_id", "text"),
                      f"doc_id long, {counts}, base_failed boolean, score double, kept boolean", start)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all documents, learned from the labels table."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
