"""Helpers shared by the training-data operators: words, batches, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.sources.workspace import new_run_folder

# A word is a run of anything but these; bytes.split() cuts UTF-8 text at exactly them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multiplier that spreads the bits of a 64-bit value (the golden ratio's fraction).
MIX = np.uint64(0x9E3779B97F4A7C15)

# Rows whose text is turned into Python objects at once inside a task.
ROWS_PER_SLICE = 256

# Id lists up to this many rows (16 bytes each) may be broadcast; longer ones are shuffled.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save_and_reread(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df to a fresh folder under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs no recomputation of
    what came before.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, schema: str | StructType, start: Callable[[], Callable]) -> DataFrame:
    """Apply a function to slices of df's Arrow batches inside each task.

    `start()` runs once per task and returns the function; that takes a record batch of at
    most ROWS_PER_SLICE rows and returns a dict of columns in the order of `schema`.
    """
    parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(parsed)
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                columns = work(batch.slice(at, ROWS_PER_SLICE))
                yield pa.RecordBatch.from_arrays([
                    c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                    for f in wanted], schema=wanted)

    return df.mapInArrow(run, parsed)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null is the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


# Lower case, with ASCII punctuation as word breaks.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text without ASCII punctuation, A-Z in lower case."""
    return text.translate(_PLAIN).split()


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """64-bit hashes of every run of `length` neighbouring words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - length + 1)
    mixed = hashes[:n].copy()
    for i in range(1, length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[i:i + n]
    return mixed


def held_out(doc_id) -> "F.Column":
    """Whether a document is kept from every model: a fifth of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def among(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join df with `ids` on `key`; a short id list is broadcast, a long one shuffled."""
    size = ids.limit(BROADCAST_ROWS + 1).count()
    return df.join(F.broadcast(ids) if size <= BROADCAST_ROWS else ids, key, how)
