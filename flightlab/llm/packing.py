"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: a level array counts the open sequences at every fill level, and
each document goes to the level that leaves the smallest sum of squared counts. That
keeps the levels spread out, so a fitting gap is at hand for later documents of any size.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from flightlab.llm.common import ROWS_PER_SLICE, read_table, utf8

WINDOW = 2048

# ASCII punctuation that ends a run of letters; an apostrophe may begin a unit with letters.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
END_ID = 1

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer treats each chunk between spaces by itself, so chunks are encoded once
    and remembered. At MEMORY entries they become the older half of the memory, from which
    chunks that come again return and the others are dropped; this changes no result.
    """

    MEMORY = 200_000

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(path: str) -> WordTokenizer:
        """One tokenizer per worker process, so that tasks find what earlier ones remembered."""
        return WordTokenizer(path)

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # The byte-level alphabet: printable bytes stand for themselves, the others for
        # the characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in plain)
        self.alphabet = {b: 256 + i for i, b in enumerate(others)}

    def _encode(self, chunk: bytes) -> bytes:
        """Ids of one chunk.

        Letters, and the marks after them, are units of their own to the tokenizer. Letters in their
        normal form can go straight to its merge table, which is much quicker than the full way. A few
        letters turn into a letter and an accent there, which would belong to the marks.
        """
        letters = chunk.rstrip(MARKS)
        if letters and letters != chunk and letters.decode().isalpha() and unicodedata.normalize(
                "NFC", letters.decode().lower()).isalpha():
            return self._recall(letters) + self._recall(chunk[len(letters):])
        text = chunk.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            if not text.isascii():
                text = chunk.decode("latin-1").translate(self.alphabet)
            ids = [t.id for t in self.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _recall(self, chunk: bytes) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self.older.get(chunk)
            if ids is None:
                ids = self._encode(chunk) if chunk else b""
            self.known[chunk] = ids
        return ids

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        # Lower case saves memory entries, but would make a special token of "<|ENDOFTEXT|>".
        chunks = (text if b"<|" in text else text.lower()).replace(b"\n", b" ").split(b" ")
        known = self.known
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > self.MEMORY:
                self.known, self.older = {}, known
            return b"".join([self._recall(c) for c in chunks])


class LevelArray:
    """Open sequences by fill level; `place` picks the level for one more document."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1)
        self.counts[window] = -0.5  # full sequences leave the sum: their level costs nothing
        self.open: list[list[int]] = [[] for _ in range(window)]
        self.gap = 0
        self.made = 0

    def new(self) -> int:
        self.made += 1
        return self.made - 1

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to window - 1 tokens."""
        n, last = self.counts, self.window - size
        here = n[1:last + 1]
        # Moving one sequence from level h to h + size changes the sum by this much.
        change = np.where(here > 0, 2 * (n[size + 1:] - here) + 2, np.inf)
        best = int(change.argmin()) if last else 0
        if last and change[best] <= 2 * n[size] + 1:
            level = best + 1
            sequence = self.open[level].pop()
            n[level] -= 1
            self.gap -= size
        else:
            level, sequence = 0, self.new()
            self.gap += last
        if level + size < self.window:
            n[level + size] += 1
            self.open[level + size].append(sequence)
        return sequence, level

    def rest(self) -> Iterator[tuple[int, int]]:
        """What is still open, fullest first."""
        for level in range(self.window - 1, 0, -1):
            for sequence in self.open[level]:
                yield sequence, level


def pack_task(documents: Iterator[tuple[int, bytes]], window: int) -> Iterator[tuple]:
    """Pieces of one task's documents, given as (id, token ids).

    Long documents fill whole sequences first. The most recent documents are held back
    until they cover the gaps of all open sequences; at the end they are cut to fill them,
    so a task leaves at most one sequence partly empty.
    """
    levels = LevelArray(window)

    def piece(doc, start, length, sequence, offset):
        doc_id, ids = doc
        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
        return doc_id, start, length, crc, len(ids) // 4, sequence, offset

    held: deque = deque()
    held_tokens = 0
    for doc_id, ids in documents:
        doc, size = (doc_id, ids), len(ids) // 4
        start = 0
        while size - start >= window:
            yield piece(doc, start, window, levels.new(), 0)
            start += window
        if start == size:
            continue
        held.append((doc, start))
        held_tokens += size - start
        while held_tokens - (first := len(held[0][0][1]) // 4 - held[0][1]) > levels.gap + window:
            doc, start = held.popleft()
            held_tokens -= first
            yield piece(doc, start, first, *levels.place(first))
    gaps = levels.rest()
    sequence, level = next(gaps, (None, window))
    for doc, start in held:
        size = len(doc[1]) // 4
        while start < size:
            if level == window:
                sequence, level = next(gaps, (None, 0))
                if sequence is None:
                    sequence = levels.new()
            length = min(size - start, window - level)
            yield piece(doc, start, length, sequence, level)
            start += length
            level += length


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    Every document's ids end with `end_id`; each id lies in exactly one piece. An empty or
    null text is that one id. Repeated rows are packed as often as they come; a null doc_id
    stays null. Only doc_id and text are read, so other columns do not matter. Each task packs
    what it reads, with no shuffle, and its sequence ids carry the task's number.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer.shared(tokenizer)
        base = TaskContext.get().partitionId() << 33

        def documents():
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                    part = batch.slice(at, ROWS_PER_SLICE)
                    for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                        yield doc_id, encode(text) + end

        names = [c.split()[0] for c in PIECES.split(", ")]

        def table(rows):
            columns = [list(c) for c in zip(*rows)]
            columns[5] = [base + s for s in columns[5]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        rows = []
        for row in pack_task(documents(), window):
            rows.append(row)
            if len(rows) == 10_000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
