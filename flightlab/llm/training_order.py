"""Token sequences in a random but fixed training order, as fixed-stride records.

Every document is tokenised and cut into sequences of one length. A keyed Feistel network
permutes the sequence numbers: it sends each of the n numbers to its own slot from 0 to n - 1
without a table or a global sort by random keys. Slots are dealt to shards of equal size, so
a reader finds slot s at byte (s % shard size) * stride of shard s // shard size, reads on in
sequence, and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.llm.common import MIX, ROWS_PER_SLICE, map_slices, read_table, save_and_reread
from flightlab.sources.workspace import new_run_folder

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 4_096
RECORDS_AT_ONCE = 1_024  # read back from a shard
ROUNDS = 6

# How the vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each number below `count`: a permutation that `key` picks.

    The network permutes the next larger power of four. A result of `count` or more is
    sent through again until it falls below.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 2**64, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            mixed = (right + k) * MIX
            mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
            left, right = right, left ^ (mixed >> (np.uint64(64) - half))
        return left << half | right

    out = once(numbers.astype(np.uint64))
    while (over := np.flatnonzero(out >= count)).size:
        out[over] = once(out[over])
    return out.astype(np.int64)


def load_ranks(path: str):
    """The byte-level tokenizer of a .tiktoken rank file."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_sequences(docs: DataFrame, ranks: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of `tokens` ids (unsigned 16 bits, little-endian) of every document.

    Ids end with the first id that the vocabulary leaves free; it also fills up the last
    sequence of a document. `length` counts ids before the filling. `task` and `number`
    identify a sequence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks)
        end = encoding.max_token_value + 1
        if end >= 1 << 16:
            raise ValueError(f"ids are stored in 16 bits, but the vocabulary has {end}")
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(at, ROWS_PER_SLICE)
                encoded = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in part.column(1).to_pylist()]
                sizes = np.array([len(ids) + 1 for ids in encoded])
                pieces = -(-sizes // tokens)
                joined = np.full(pieces.sum() * tokens, end, "<u2")
                for ids, begin in zip(encoded, (np.cumsum(pieces) - pieces) * tokens):
                    joined[begin:begin + len(ids)] = ids
                count = int(pieces.sum())
                starts = (np.arange(count) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, task, np.int32)), pa.array(np.arange(number, number + count)),
                     part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), pieces))), pa.array(starts),
                     pa.array(np.minimum(tokens, np.repeat(sizes, pieces) - starts)),
                     pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(
                         np.arange(count + 1, dtype=np.int32) * (2 * tokens)), pa.py_buffer(joined)])],
                    ["task", "number", "doc_id", "start", "length", "token_ids"])
                number += count

    return docs.select("doc_id", "text").mapInArrow(
        run, "task int, number long, doc_id long, start long, length long, token_ids binary")


def in_training_order(docs: DataFrame, ranks: str, key: int = 2024, tokens: int = SEQUENCE_TOKENS,
                      shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """slot, shard, doc_id, start, length and token_ids of every sequence, shard by shard in slot order.

    An empty or null text is one sequence that holds just the end id; repeated rows give
    sequences of their own; a null doc_id stays null. Other columns are ignored. The cut
    sequences are saved once, so the order is fixed from then on, whatever tasks are rerun.
    """
    cut = save_and_reread(cut_sequences(docs, ranks, tokens), "sequences", "zstd")
    # One row per task that cut texts.
    sizes = dict(cut.groupBy("task").count().collect())
    first = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[t] for t in sorted(sizes))]).tolist()))
    count = sum(sizes.values())

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            numbers = np.array([first[t] for t in batch.column(0).to_pylist()]) + batch.column(1).to_numpy()
            slots = permuted(numbers, count, key)
            return {"slot": slots, "shard": slots // shard_sequences} | {
                c: batch.column(c) for c in ("doc_id", "start", "length", "token_ids")}
        return work

    placed = map_slices(cut, "slot long, shard long, doc_id long, start long, length long, token_ids binary", start)
    # Slots are dense, so every shard is a partition of its own without sampling for ranges.
    return placed.repartitionById(max(1, -(-count // shard_sequences)), F.col("shard").cast("int")).sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, folder: str, tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write one binary file per shard into `folder`, a URI that every executor reaches.

    Returns a row per sequence: all columns but its ids, and the file and offset where its record begins. A
    file appears under its name only when it is complete, so a task that is run again replaces it by the same
    bytes.
    """
    kept = ordered.drop("token_ids")
    schema = StructType(kept.schema.fields + StructType.fromDDL("file string, offset long").fields)
    slot, shard_at, ids_at = (ordered.columns.index(c) for c in ("slot", "shard", "token_ids"))
    others = [ordered.columns.index(c) for c in kept.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(schema)
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        shard, out, rows = None, None, []

        def close() -> Iterator[pa.RecordBatch]:
            out.close()
            name = f"shard-{shard:06d}.bin"
            store.move(f"{root}/.{name}-{attempt}", f"{root}/{name}")
            for part in rows:
                offsets = part.column(slot).to_numpy() % shard_sequences * (2 * tokens)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in others), pa.array(
                    [f"{folder}/{name}"] * len(part)), pa.array(offsets)], schema=wanted)

        for batch in batches:
            shards = batch.column(shard_at).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if shards[begin] != shard:
                    if out:
                        yield from close()
                    shard, rows = int(shards[begin]), []
                    out = store.open_output_stream(f"{root}/.shard-{shard:06d}.bin-{attempt}")
                part = batch.slice(begin, end - begin)
                for ids in part.column(ids_at):
                    out.write(ids.as_buffer())
                rows.append(pa.RecordBatch.from_arrays(
                    [c if i != ids_at else pa.nulls(len(part)) for i, c in enumerate(part.columns)], part.schema.names))
        if out:
            yield from close()

    return ordered.mapInArrow(run, schema)


def with_token_ids(index: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of `write_shards` with their `token_ids`, read back from the shard files.

    Neighbouring records are read at once.
    """
    schema = StructType(index.schema.fields + StructType.fromDDL("token_ids binary").fields)
    file_at, offset_at = (index.columns.index(c) for c in ("file", "offset"))
    stride = 2 * tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, RECORDS_AT_ONCE):
                part = batch.slice(at, RECORDS_AT_ONCE)
                files, offsets = part.column(file_at).to_pylist(), part.column(offset_at).to_numpy()
                cuts = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]
                             or offsets[i] != offsets[i - 1] + stride), len(files)]
                data = bytearray()
                for begin, end in zip(cuts, cuts[1:]):
                    store, path = FileSystem.from_uri(files[begin])
                    with store.open_input_file(path) as f:
                        data += f.read_at((end - begin) * stride, int(offsets[begin]))
                ids = pa.Array.from_buffers(pa.binary(), len(files), [None, pa.py_buffer(
                    np.arange(len(files) + 1, dtype=np.int32) * stride), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, ids], schema=wanted)

    return index.mapInArrow(run, schema)


def read_slots(folder: str, first: int, tokens: int = SEQUENCE_TOKENS,
               shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Sequences of written shards from slot `first` on."""
    store, root = FileSystem.from_uri(folder)
    shard, skip = divmod(first, shard_sequences)
    while store.get_file_info(path := f"{root}/shard-{shard:06d}.bin").is_file:
        with store.open_input_file(path) as f:
            f.seek(skip * tokens * 2)
            while record := f.read(tokens * 2):
                yield np.frombuffer(record, "<u2")
        shard, skip = shard + 1, 0


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 512 tokens in training order, written to shards.

    `file` and `offset` say where a sequence's record begins. The shards are complete on return.
    """
    ordered = in_training_order(read_table(spark, folder, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    index = save_and_reread(write_shards(ordered, new_run_folder(spark, "shards")), "shard-index")
    return with_token_ids(index)
