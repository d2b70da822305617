"""Near-duplicate documents by MinHash bands, odd sketches and full shingle sets.

1. Every text becomes a set of five-word shingles and 120 MinHash values. Texts with
   equal sets form one class; only one document per class goes on.
2. The values are cut into 20 bands. Documents that share a band with another are
   candidates, and chains of shared bands form neighbourhoods.
3. Within a neighbourhood, odd sketches (parity bitmaps of the MinHash values, whose XOR
   counts the differing values) rule out most pairs; the rest are confirmed on full sets.
   Components grow outward from one document at a time, so a document is compared only
   with those not reached yet, and no list of pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.common import MIX, among, map_slices, read_table, save_and_reread, utf8, window_hashes
from flightlab.llm.components import connected_components

SHINGLE_WORDS = 5
# Bands of 6 values find a pair of similarity 0.85 with probability 0.9999.
BANDS, BAND_VALUES = 20, 6
SKETCH_BITS = 256

# A neighbourhood beyond either bound is cut into blocks, compared two at a time.
BLOCK_DOCS = 1_000
BLOCK_SHINGLES = 2_000_000

# Shingles of other documents that are held against one document at a time.
COMPARED_SHINGLES = 1 << 17

_random = np.random.default_rng(5)
_MULTIPLIERS = _random.integers(1, 2**32, BANDS * BAND_VALUES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint64).astype(np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
    one to four words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 120 hash functions."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        part = low[at:at + 512, None] * _MULTIPLIERS
        part += _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity bitmap of MinHash values: each value flips the bit that it hashes to."""
    place = ((values.astype(np.uint64) + (np.arange(len(values), dtype=np.uint64) << np.uint64(32)))
             * MIX >> np.uint64(56)).astype(np.int64)
    bits = np.bincount(place, minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _signatures():
    def work(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t) for t in utf8(batch.column(1))]
        bands = []
        for s in sets:
            if len(s):
                keys = [xxhash.xxh3_64_intdigest(v.tobytes(), seed=i)
                        for i, v in enumerate(minhash(s).reshape(BANDS, BAND_VALUES))]
                bands.append(np.array(keys, np.uint64).view(np.int64))
            else:
                bands.append(None)
        return {"doc_id": batch.column(0), "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": bands}
    return work


def _sets():
    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "neighbourhood": batch.column(2), "blocks": batch.column(3),
                "shingles": [shingles(t).tobytes() for t in utf8(batch.column(1))]}
    return work


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set of its component.

    Two sets are linked if 100 * intersection >= percent * union.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([odd_sketch(minhash(s)) for s in sets])
    # Similarity s leaves about 240 * (1 - s) flips. Beyond five standard deviations of
    # that, a pair cannot be a link.
    gap = 1 - percent / 100
    flips = 2 * len(_MULTIPLIERS) * gap + 10 * np.sqrt(len(_MULTIPLIERS) * gap * (1 - gap)) + 6
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips) + 8
    group = np.full(n, -1)
    for first in range(n):
        if group[first] >= 0:
            continue
        group[first] = first
        frontier = [first]
        while frontier:
            here = frontier.pop()
            rest = np.flatnonzero(group < 0)
            if not len(rest):
                break
            small, large = np.minimum(sizes[rest], sizes[here]), np.maximum(sizes[rest], sizes[here])
            rest = rest[100 * small >= percent * large]
            apart = np.bitwise_count(sketches[rest] ^ sketches[here]).sum(axis=1)
            rest = rest[apart <= most]
            if not len(rest):
                continue
            # Which shingles of the others are in this set: both are sorted and distinct.
            common = np.zeros(len(rest), np.int64)
            ends = np.cumsum(sizes[rest])
            for part in np.split(np.arange(len(rest)), np.flatnonzero(np.diff(ends // COMPARED_SHINGLES)) + 1):
                joined = np.concatenate([sets[i] for i in rest[part]])
                at = np.minimum(np.searchsorted(sets[here], joined), sizes[here] - 1)
                starts = ends[part] - sizes[rest[part]]
                common[part] = np.add.reduceat((sets[here][at] == joined).astype(np.int64), starts - starts[0])
            found = rest[100 * common >= percent * (sizes[rest] + sizes[here] - common)]
            group[found] = first
            frontier.extend(found.tolist())
    return group


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids)
        # Views of the table's own memory, not copies.
        sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in table.column("shingles")]
        group = linked_groups([sets[i] for i in order], percent)
        ids = ids[order]
        return pa.table({"neighbourhood": pa.array([table.column("neighbourhood")[0].as_py()] * len(ids), pa.int64()),
                         "split": pa.array([table.column("blocks")[0].as_py() > 1] * len(ids)),
                         "a": ids, "b": ids[group]})
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links of at least `percent` percent
    shingle similarity. Empty and null texts have no shingles and stand alone. Repeated
    rows are copies of each other; a null doc_id is linked with nothing and kept. Columns other
    than doc_id and text are ignored.
    """
    signatures = save_and_reread(
        map_slices(docs.select("doc_id", "text"),
                   "doc_id long, n_shingles long, digest binary, bands array<long>", _signatures),
        "signatures")
    classes = save_and_reread(
        signatures.where("digest is not null and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "classes")
    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("first").alias("b"), F.max("first").alias("top"))
              .where("b < top").select("band", "b"))
    near = connected_components(banded.join(shared, "band").select(F.col("first").alias("a"), "b"))

    members = near.join(classes.select(F.col("first").alias("node"), "n"), "node")
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = save_and_reread(members.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("neighbourhood"), "blocks"), "neighbourhoods")
    texts = among(docs.select("doc_id", "text"), members, "doc_id", "inner")
    sets = map_slices(texts.select("doc_id", "text", "neighbourhood", "blocks"),
                      "doc_id long, neighbourhood long, blocks int, shingles binary", _sets)
    # Every two blocks of a neighbourhood meet in one group; most have a single block.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    groups = sets.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = groups.where("blocks = 1 or other != block").withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("block", "other")
    links = save_and_reread(
        groups.groupBy("neighbourhood", "low", "high")
        .applyInArrow(_compare(percent), "neighbourhood long, split boolean, a long, b long").where("a != b"),
        "confirmed-links")
    # A neighbourhood of one block is finished; blocks of larger ones are joined up.
    found = links.where("not split").select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        connected_components(links.where("split").select("a", "b")))

    named = classes.select("digest", F.col("first").alias("node")).join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    whole = F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    linked = signatures.where(whole).join(named, "digest").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))
    alone = signatures.where(~whole).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, at 85 percent shared shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))
