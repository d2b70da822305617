"""Score documents by how well each word is predicted from both sides.

A small network sees two words on either side of a masked one and gives a probability to
every word class; a word's share of its class in the whole corpus then gives the probability
of the word itself. The sum of the log-probabilities of all words, each predicted from its
neighbours, is the document's pseudo-likelihood; garbled or machine-made text scores low.

The whole corpus takes part in training: word counts over all documents fix the classes, and in
each round every task trains on masked words of all its documents, starting from the shared
weights; the tasks' weights are then averaged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.common import ROWS_PER_SLICE, map_slices, plain_words, read_table, save_and_reread, utf8

# The commonest words are classes of their own; the others share classes by hash.
OWN_CLASSES, SHARED_CLASSES = 191, 64
CLASSES = OWN_CLASSES + SHARED_CLASSES
EDGE = CLASSES  # stands beyond both ends of a text

OFFSETS = (-2, -1, 1, 2)
WIDTH = 32
ROUNDS = 2  # each masks its share of the words, so that every word is predicted once
BATCH = 1_024

# A task numbers words anew after so many words, or so many distinct ones.
BLOCK_WORDS, BLOCK_VOCABULARY = 4_000_000, 300_000


class WindowNetwork:
    """Class probabilities from the classes of the neighbours."""

    def __init__(self, prior: np.ndarray, seed: int = 1):
        r = np.random.default_rng(seed)
        self.p = [r.normal(0, 0.1, (len(OFFSETS), CLASSES + 1, WIDTH)).astype(np.float32),
                  r.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32), np.log(prior).astype(np.float32)]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """around: a row of classes per offset."""
        return np.tanh(sum(self.p[0][k].take(c, axis=0) for k, c in enumerate(around)))

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Of each word of a run of texts; EDGE separates texts and has no meaning itself."""
        padded = np.concatenate([[EDGE] * 2, classes, [EDGE] * 2]).astype(np.intp)
        out = np.empty(len(classes), np.float32)
        weights, ones = np.vstack([self.p[1], self.p[2]]), np.ones(CLASSES, np.float32)
        for at in range(0, len(classes), BATCH):
            n = min(BATCH, len(classes) - at)
            hidden = self.hidden([padded[at + 2 + o:at + 2 + o + n] for o in OFFSETS])
            logits = np.column_stack([hidden, ones[:1].repeat(n)]) @ weights
            own = logits[np.arange(n), np.minimum(classes[at:at + n], CLASSES - 1)]
            np.exp(logits, out=logits)
            out[at:at + n] = own - np.log(logits @ ones)
        return out

    def step(self, around: np.ndarray, target: np.ndarray, memory: list[np.ndarray], rate: float = 0.05) -> None:
        """One Adagrad step on masked words."""
        hidden = self.hidden(around)
        p = np.exp(hidden @ self.p[1] + self.p[2])
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(target)), target] -= 1
        p /= len(target)
        inner = (p @ self.p[1].T) * (1 - hidden * hidden)
        inputs = np.zeros((len(OFFSETS), CLASSES + 1, len(target)), np.float32)
        for k, c in enumerate(around):
            inputs[k, c, np.arange(len(target))] = 1
        for weights, seen, g in zip(self.p, memory, (inputs @ inner, hidden.T @ p, p.sum(axis=0))):
            seen += g * g
            weights -= rate * g / (np.sqrt(seen) + 1e-6)


def number_words(docs: DataFrame) -> DataFrame:
    """Every text as word numbers, and the vocabularies that the numbers point into.

    Documents come in blocks with a vocabulary each. A row is a document (block, doc_id and
    `numbers`, 32 bits per word) or a word of a block (block, number, word and its count n
    there). `word` is a 64-bit hash.
    """
    names = ["block", "doc_id", "numbers", "number", "word", "n"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64()]

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        known, seen = defaultdict(count().__next__), np.zeros(0, np.int64)

        def vocabulary() -> pa.RecordBatch:
            n = len(known)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, n).view(np.int64)
            return rows(n, block=np.full(n, block), number=np.arange(n, dtype=np.int32), word=hashes, n=seen)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(at, ROWS_PER_SLICE)
                texts = [np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                         for words in map(plain_words, utf8(part.column(1)))]
                before, seen = seen, np.bincount(np.concatenate(texts), minlength=len(known))
                seen[:len(before)] += before
                yield rows(len(texts), block=np.full(len(texts), block), doc_id=part.column(0),
                           numbers=[t.tobytes() for t in texts])
                if len(known) > BLOCK_VOCABULARY or seen.sum() > BLOCK_WORDS:
                    yield vocabulary()
                    block += 1
                    known, seen = defaultdict(count().__next__), np.zeros(0, np.int64)
        if known:
            yield vocabulary()

    return docs.select("doc_id", "text").mapInArrow(
        run, "block long, doc_id long, numbers binary, number int, word long, n long")


def _classify(own: np.ndarray, totals: np.ndarray) -> Callable:
    """own: words with a class of their own, in class order; totals: words in each shared class."""
    order = np.argsort(own)

    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        number, word, n = (vocabulary.column(c).to_numpy() for c in ("number", "word", "n"))
        shared = word % SHARED_CLASSES
        classes, share = np.zeros((2, len(word)))
        classes[number], share[number] = OWN_CLASSES + shared, np.log(n / np.maximum(totals[shared], 1))
        if len(word):
            nearest = order[np.minimum(np.searchsorted(own, word, sorter=order), len(own) - 1)]
            single = own[nearest] == word
            classes[number[single]], share[number[single]] = nearest[single], 0
        classes = classes.astype(np.uint8)
        numbers = [np.frombuffer(t, np.int32) for t in texts.column("numbers").to_pylist()]
        return pa.table({"doc_id": texts.column("doc_id"), "classes": pa.array([classes[t].tobytes() for t in numbers], pa.binary()),
                         "share": pa.array([share[t].sum() for t in numbers], pa.float64())})
    return run


def encode_classes(numbered: DataFrame, counts: DataFrame, own: np.ndarray, totals: np.ndarray) -> DataFrame:
    """(doc_id, classes, share): one byte per word, and the summed log of each word's share of its class."""
    texts = numbered.where("numbers is not null").select("block", "doc_id", "numbers")
    words = numbered.where("numbers is null").select(
        F.col("block").alias("home"), "number", "word").join(counts, "word")
    return texts.groupBy("block").cogroup(words.groupBy("home")).applyInArrow(
        _classify(own, totals), "doc_id long, classes binary, share double")


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts with two edges after each, and where each text begins."""
    texts = column.to_pylist()
    joined = np.frombuffer(bytes([EDGE, EDGE]).join(texts) + bytes([EDGE, EDGE]), np.uint8)
    return joined, np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])


def _train_round(encoded: DataFrame, network: WindowNetwork, turn: int) -> WindowNetwork:
    shared = encoded.sparkSession.sparkContext.broadcast(network)
    sizes = [w.size for w in network.p]

    def pack(weights: list[np.ndarray], n: int) -> pa.RecordBatch:
        joined = np.concatenate([w.ravel() for w in weights]).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([joined.tobytes()], pa.binary())], ["n", "weights"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = WindowNetwork(np.ones(CLASSES))
        net.p = [w.copy() for w in shared.value.p]
        memory, n = [np.full_like(w, 1e-4) for w in net.p], 0
        for batch in batches:
            joined, _ = _joined(batch.column(1))
            padded = np.concatenate([[EDGE] * 2, joined, [EDGE] * 2]).astype(np.intp)
            places = np.random.default_rng(len(joined)).permutation(len(joined))[turn::ROUNDS]
            places = places[joined[places] != EDGE]
            for at in range(0, len(places), BATCH):
                pick = places[at:at + BATCH]
                net.step(np.stack([padded[pick + 2 + o] for o in OFFSETS]), joined[pick], memory)
            n += len(places)
        if n:
            yield pack(net.p, n)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            for count, weights in zip(*(c.to_pylist() for c in batch.columns)):
                total, n = total + np.frombuffer(weights, np.float32).astype(np.float64) * count, n + count
        if n:
            yield pack([total / n], n)

    trained = encoded.mapInArrow(train, "n long, weights binary")
    # Averages of averages: neither a task nor the driver gets the weights of all tasks.
    groups = max(1, int(len(encoded.inputFiles()) ** 0.5))
    rows = trained.repartition(groups).mapInArrow(average, "n long, weights binary").collect()
    if rows:
        n = sum(r["n"] for r in rows)
        mean = sum(np.frombuffer(r["weights"], np.float32) * np.float64(r["n"] / n) for r in rows).astype(np.float32)
        network.p = [part.reshape(w.shape) for part, w in zip(np.split(mean, np.cumsum(sizes)[:-1]), network.p)]
    return network


def score_pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood (null without words) of every document.

    Null and empty texts have no words and a log-likelihood of 0; repeated rows score alike;
    columns other than doc_id and text are ignored.
    """
    numbered = save_and_reread(number_words(docs), "word-numbers", "zstd")
    counts = save_and_reread(
        numbered.where("numbers is null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()
    totals = np.zeros(SHARED_CLASSES)
    for shared, n in counts.groupBy(F.pmod("word", F.lit(SHARED_CLASSES))).agg(F.sum("n")).collect():
        totals[shared] = n
    for r in top:
        totals[r["word"] % SHARED_CLASSES] -= r["n"]
    prior = np.ones(CLASSES)
    prior[:len(top)] += [r["n"] for r in top]
    prior[OWN_CLASSES:] += totals

    encoded = save_and_reread(
        encode_classes(numbered, counts, np.array([r["word"] for r in top], np.int64), totals), "word-classes")
    network = WindowNetwork(prior / prior.sum())
    for turn in range(ROUNDS):
        network = _train_round(encoded, network, turn)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            joined, first = _joined(batch.column(1))
            values = shared.value.log_probabilities(joined).astype(np.float64)
            values[joined == EDGE] = 0
            sums = np.add.reduceat(values, first) + batch.column(2).to_numpy()
            n = np.diff(np.append(first, len(joined))) - 2
            return {"doc_id": batch.column(0), "n_words": n, "log_likelihood": sums,
                    "mean_log_likelihood": [s / k if k else None for s, k in zip(sums.tolist(), n.tolist())]}
        return work

    return map_slices(encoded, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double", start)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_pseudo_likelihood(read_table(spark, folder, "documents"))
