"""Repeatable random splits and cross-validation folds.

Membership comes from a salted 64-bit hash of a row key, so it does not depend on how
the data is partitioned, which task reads it or whether a task is re-run, and train
and test filters over the same input never overlap or miss a row. The split key is a
record's storage position (see `flightlab.sources.raw.RECORD_ID`), never its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab import spec

SPLIT = "split"
FOLD = "fold"

_BUCKETS = 1_000_000


def hash_unit(keys: Sequence[str | Column], salt: str) -> Column:
    """A number in [0, 1) drawn from a salted hash of `keys`."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(salt), *cols), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def assign_split(
    df: DataFrame,
    key: str | Sequence[str],
    train_share: float = spec.TRAIN_SHARE,
    seed: int = spec.SPLIT_SEED,
) -> DataFrame:
    """Add `split` = 'train' with probability `train_share`, else 'test'."""
    keys = [key] if isinstance(key, str) else list(key)
    u = hash_unit(keys, f"split:{seed}")
    return df.withColumn(SPLIT, F.when(u < F.lit(train_share), "train").otherwise("test"))


def assign_folds(
    df: DataFrame,
    k: int,
    key: str | Sequence[str] | None = None,
    seed: int = spec.FOLD_SEED,
) -> DataFrame:
    """Add an int `fold` in [0, k) from a salted hash of `key` (default: every column).

    Hashing whole rows keeps exact copies of a row in one fold, so a fold never
    validates on rows it was trained on.
    """
    keys = list(df.columns) if key is None else ([key] if isinstance(key, str) else list(key))
    return df.withColumn(
        FOLD, F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), *[F.col(c) for c in keys]), F.lit(k)).cast("int")
    )


def split_sizes(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Rows and labelled rows per split value."""
    return df.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(label)).alias("labelled_rows"),
    )
