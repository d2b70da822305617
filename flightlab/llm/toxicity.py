"""Toxicity scores from a bidirectional gated recurrent network over text windows.

Toxic passages are a few words in an otherwise ordinary text, so the network reads short
overlapping windows and a document scores as its worst window. Every word enters as a small
vector: how strongly the word itself, and its character sequences, speak for toxic
documents. The recurrent states of both directions are pooled by attention. Everything is
trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.common import MIX, ROWS_PER_SLICE, held_out, map_slices, plain_words, read_table, utf8

STEPS, STRIDE = 32, 24
HIDDEN = 8
FEATURES = 6
TABLE_BITS = 18
GRAM_LENGTHS = (3, 4, 5, 6)

# At most so many labelled documents of each class are trained on.
SAMPLE_PER_CLASS = {1: 2_500, 0: 4_000}

def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(31))) * MIX >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def character_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of each word, and of its character sequences with the word they are in.

    Sequences of 3 to 6 bytes are taken with the word's edges marked, so that a prefix
    differs from the same letters inside a word.
    """
    joined = np.frombuffer(b"<" + b"><".join(words) + b">" + b"\0" * 6, np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(ends, lengths) - np.arange(ends[-1])
    prefix = np.zeros(ends[-1], np.uint64)
    slots, owners = [], []
    for i in range(max(GRAM_LENGTHS)):
        prefix = (prefix + joined[i:i + ends[-1]] + np.uint64(1)) * np.uint64(0x100000001B3)
        if i + 1 in GRAM_LENGTHS:
            fits = left > i
            slots.append(_slots(prefix[fits]))
            owners.append(owner[fits])
    # A whole word's hash sums its bytes, each times a power that depends on its place.
    at = np.repeat(ends - lengths, lengths)
    power = (np.arange(ends[-1]) - at).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    whole = np.add.reduceat((joined[:ends[-1]] + np.uint64(7)) * power * power * MIX, ends - lengths)
    return _slots(whole), np.concatenate(slots), np.concatenate(owners)


def _grouped_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, sequence slots word by word, and where each word's sequences begin and end."""
    word, gram, owner = character_slots(words)
    return word, gram[np.argsort(owner, kind="stable")], np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))


def _portions(words: list[bytes]) -> list[list[bytes]]:
    return [words[i:i + 20_000] for i in range(0, len(words), 20_000)]


class Evidence:
    """Log-odds of toxic documents per word and per character sequence, from document counts."""

    def __init__(self, words: np.ndarray, grams: np.ndarray):
        self.words, self.grams = words, grams

    @classmethod
    def learn(cls, documents: list[list[bytes]], toxic: np.ndarray) -> Evidence:
        known = {w: i for i, w in enumerate(set(itertools.chain.from_iterable(documents)))}
        parts = [_grouped_slots(part) for part in _portions(list(known) or [b""])]
        word, gram = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        starts = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
        counts = np.zeros((2, 2, 1 << TABLE_BITS))
        for text, label in zip(documents, toxic):
            ids = [known[w] for w in set(text)]
            if ids:
                counts[0, label, np.unique(word[ids])] += 1
                counts[1, label, np.unique(np.concatenate([gram[starts[i]:starts[i + 1]] for i in ids]))] += 1
        share = max(toxic.mean(), 1e-3) if len(toxic) else 0.5
        # Six imaginary documents with the usual share pull rare words towards no evidence.
        odds = np.log((counts[:, 1] + 6 * share) / (counts[:, 0] + 6 * (1 - share)) * (1 - share) / share)
        return cls(*odds.astype(np.float32))

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """The network's input for each word."""
        return np.concatenate([self._vectors(part) for part in _portions(words)])

    def _vectors(self, words: list[bytes]) -> np.ndarray:
        word, gram, starts = _grouped_slots(words)
        odds, starts = self.grams[gram], starts[:-1]
        out = np.empty((len(words), FEATURES), np.float32)
        out[:, 0] = self.words[word]
        out[:, 1] = np.maximum.reduceat(odds, starts)
        out[:, 2] = np.add.reduceat(odds, starts) / np.diff(np.append(starts, len(odds)))
        out[:, 3] = np.minimum.reduceat(odds, starts)
        out[:, 4] = np.minimum([len(w) for w in words], 16) / 8
        out[:, 5] = 1  # tells a word from padding
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent cells in both directions, attention pooling and a logistic output."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        self.p = {"wx": r.normal(0, 0.3, (2, FEATURES, 3 * HIDDEN)), "b": np.zeros((2, 1, 3 * HIDDEN)),
                  "wh": r.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)), "att": r.normal(0, 0.3, 2 * HIDDEN),
                  "out": r.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """Input part of the gates for each direction; depends on the word alone."""
        return vectors @ self.p["wx"] + self.p["b"]

    def forward(self, gates: np.ndarray, keep: bool = False):
        """Logits of windows from their input gates (2, steps, windows, 3 * HIDDEN).

        The second direction's steps are in reverse order.
        """
        _, steps, n, _ = gates.shape
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((steps, 2, n, HIDDEN), np.float32)
        kept = []
        for t in range(steps):
            from_h = h @ self.p["wh"]
            zr = _sigmoid(gates[:, t, :, :2 * HIDDEN] + from_h[..., :2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            c = np.tanh(gates[:, t, :, 2 * HIDDEN:] + r * from_h[..., 2 * HIDDEN:])
            if keep:
                kept.append((h, z, r, c, from_h[..., 2 * HIDDEN:]))
            h = c + z * (h - c)
            states[t] = h
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        attention = both @ self.p["att"]
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, both)
        logits = pooled @ self.p["out"] + self.p["bias"]
        return (logits, both, attention, pooled, kept) if keep else logits

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted log loss; x holds word vectors (steps, windows, FEATURES)."""
        both_x = np.stack([x, x[::-1]])
        steps, n, _ = x.shape
        gates = self.gates(both_x.reshape(2, steps * n, FEATURES)).reshape(2, steps, n, -1)
        logits, both, attention, pooled, kept = self.forward(gates, keep=True)
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        error = (_sigmoid(logits) - y) * weight / weight.sum()
        g["out"], g["bias"] = error @ pooled, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"]
        d_att = attention * (np.einsum("tnh,nh->tn", both, d_pooled) - (pooled * d_pooled).sum(axis=1))
        g["att"] = np.einsum("tn,tnh->h", d_att, both)
        d_both = attention[..., None] * d_pooled + d_att[..., None] * p["att"]
        d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]], axis=1)
        d_h = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(steps)):
            h, z, r, c, candidate = kept[t]
            d_h = d_h + d_states[t]
            d_c = d_h * (1 - z) * (1 - c * c)
            d_z = d_h * (h - c) * z * (1 - z)
            d_r = d_c * candidate * r * (1 - r)
            d_from_h = np.concatenate([d_z, d_r, d_c * r], axis=2)
            d_gates = np.concatenate([d_z, d_r, d_c], axis=2)
            g["wx"] += both_x[:, t].transpose(0, 2, 1) @ d_gates
            g["b"] += d_gates.sum(axis=1, keepdims=True)
            g["wh"] += h.transpose(0, 2, 1) @ d_from_h
            d_h = d_h * z + d_from_h @ p["wh"].transpose(0, 2, 1)
        return g


def windows(count: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text of `count` words."""
    return np.arange(0, max(count - STEPS + STRIDE, 1), STRIDE)


def _cut(ids: np.ndarray) -> np.ndarray:
    """Windows of one text's word rows; row 0 pads the end."""
    starts = windows(len(ids))
    padded = np.concatenate([ids, np.zeros(starts[-1] + STEPS - min(len(ids), starts[-1] + STEPS), ids.dtype)])
    return padded[starts[:, None] + np.arange(STEPS)]


class Scorer:
    """A trained network with its word evidence; scores whole texts."""

    MEMORY = 200_000

    def __init__(self, evidence: Evidence, network: Network, scale: float = 1.0, shift: float = 0.0):
        self.evidence, self.network, self.scale, self.shift = evidence, network, scale, shift
        self.rows: dict[bytes, int] = {}
        self.table = None

    def __getstate__(self):
        return self.__dict__ | {"rows": {}, "table": None}

    def forget_words(self) -> None:
        self.rows, self.table = {}, None

    def _windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Word rows of all windows of all texts, and the first window of each text."""
        if self.table is None or len(self.rows) > self.MEMORY:
            self.rows, self.table = {}, np.zeros((1, FEATURES), np.float32)
        new = [w for w in set(itertools.chain.from_iterable(texts)) if w not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, self.evidence.vectors(new)])
        cut = [_cut(np.fromiter(map(self.rows.__getitem__, t), np.int32, len(t))) for t in texts]
        return np.concatenate(cut), np.cumsum([0] + [len(c) for c in cut[:-1]])

    def window_logits(self, rows: np.ndarray) -> np.ndarray:
        used, rows = np.unique(rows, return_inverse=True)
        gates = self.network.gates(self.table[used])
        out = np.empty(len(rows), np.float32)
        for at in range(0, len(rows), 2048):
            part = rows[at:at + 2048].T
            out[at:at + 2048] = self.network.forward(np.stack([gates[0][part], gates[1][part[::-1]]]))
        return out

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        rows, first = self._windows(texts)
        return np.maximum.reduceat(self.window_logits(rows), first)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Probability-like scores, 0.5 and above for toxic texts."""
        return _sigmoid(self.scale * (self.logits([plain_words(t) for t in texts]) - self.shift).astype(np.float64))


def _fit_network(parts: list[tuple[Scorer, list, np.ndarray]], rounds: int, seed: int) -> Network:
    """Adam on each document's most toxic window, chosen anew each round.

    At first, the window with most word evidence counts as the most toxic. Ordinary documents
    add a random window.
    """
    r = np.random.default_rng(seed)
    network = Network(seed)
    m = {k: np.zeros_like(v) for k, v in network.p.items()}
    v = {k: np.zeros_like(x) for k, x in network.p.items()}
    cuts = [(s, *s._windows(texts), y) for s, texts, y in parts]
    step = 0
    for turn in range(rounds):
        xs, ys = [], []
        for scorer, rows, first, y in cuts:
            scorer.network = network
            table = scorer.table
            value = scorer.window_logits(rows) if turn else table[rows, 0].max(axis=1) + table[rows, 1].max(axis=1)
            ends = np.append(first[1:], len(rows))
            top = np.array([a + value[a:b].argmax() for a, b in zip(first, ends)])
            extra = r.integers(first, ends)[y == 0]
            xs.append(table[np.concatenate([rows[top], rows[extra]])])
            ys.append(np.concatenate([y, np.zeros(len(extra), y.dtype)]))
        x, y = np.concatenate(xs).transpose(1, 0, 2), np.concatenate(ys).astype(np.float32)
        weight = np.where(y == 1, max(1.0, (y == 0).sum() / max(1, (y == 1).sum()) / 2), 1).astype(np.float32)
        order = r.permutation(len(y))
        for at in range(0, len(y), 256):
            pick = order[at:at + 256]
            g = network.gradients(x[:, pick], y[pick], weight[pick])
            step += 1
            for k in g:
                m[k] += 0.1 * (g[k] - m[k])
                v[k] += 0.001 * (g[k] ** 2 - v[k])
                network.p[k] -= 0.01 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return network


def train(texts: list[bytes], toxic: list[int], rounds: int = 0, seed: int = 1) -> Scorer:
    """Fit a scorer on labelled texts.

    The network learns from word evidence that was counted on the other half of the texts;
    it thus meets words as it will meet them in new texts. The threshold is set on the same
    halves, where it makes the fewest errors; a false alarm there weighs as much as two missed documents.
    """
    documents, y = [plain_words(t) for t in texts], np.asarray(toxic, np.int64)
    half = np.random.default_rng(seed).permutation(len(y)) % 2
    parts = []
    for k in (0, 1):
        mine, other = np.flatnonzero(half == k), np.flatnonzero(half != k)
        if len(mine) and len(other):
            parts.append((Scorer(Evidence.learn([documents[i] for i in other], y[other]), None),
                          [documents[i] for i in mine], y[mine]))
    evidence = Evidence.learn(documents, y)
    if not parts or y.min() == y.max():  # nothing to tell apart: everything is as labelled
        return Scorer(evidence, Network(seed), 0.0 if not len(y) else 1e-3, -1e4 if len(y) and y.max() else 1e4)
    network = _fit_network(parts, rounds or int(np.clip(60_000 // len(y), 12, 60)), seed)
    logits = np.concatenate([s.logits(t) for s, t, _ in parts])
    y = np.concatenate([labels for _, _, labels in parts])
    order = np.argsort(logits)
    logits, y = logits[order], y[order]
    missed = np.append(0, np.cumsum(y == 1)) / (y == 1).sum()
    false = 1 - np.append(0, np.cumsum(y == 0)) / (y == 0).sum()
    errors = missed + 2 * false
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    cut = best[len(best) // 2]
    return Scorer(evidence, network, 1.0, float(edges[cut] + edges[cut + 1]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels to train on: up to SAMPLE_PER_CLASS documents, picked by hash.

    Documents held out from all models never enter. The ids are few by construction, so
    they are broadcast and only their texts leave the scan.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
    picked = [usable.where(F.col("toxic") == k).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in SAMPLE_PER_CLASS.items()]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Whole texts are read. Empty and null texts score like a window without words; repeated rows
    score alike; a null doc_id keeps its score. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def start():
        model = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch.column(0), "score": model(utf8(batch.column(1)))}
        return work

    scored = map_slices(docs.select("doc_id", "text"), "doc_id long, score double", start)
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_harmless(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of docs, with all their columns, whose text scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    place = docs.columns.index("text")

    def run(batches):
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(at, ROWS_PER_SLICE)
                yield part.filter(pa.array(model(utf8(part.column(place))) < 0.5))
        model.forget_words()  # the worker process goes on to other stages

    return docs.mapInArrow(run, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Scorer:
    sample = labelled_sample(docs, labels).toArrow().sort_by("doc_id")
    return train(utf8(sample.column("text").combine_chunks()), sample.column("toxic").to_pylist())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
