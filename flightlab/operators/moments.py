"""Least squares from sums that one pass over the rows gathers.

A linear fit needs only the number of rows, the means and the co-moments of its features and label. They are
gathered per group of rows, so models of many combinations of groups, such as cross-validation folds, cost one
pass together. Each model is then fitted by Spark ML on a few stand-in rows with the same means and co-moments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = "part string, n bigint, mean array<double>, spread array<double>, low array<double>, high array<double>"


@dataclass
class Moments:
    """Rows, means, sums of products of deviations, and ranges; the label is the last column."""

    n: int
    mean: np.ndarray
    spread: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        apart = rows - mean
        return Moments(len(rows), mean, apart.T @ apart, rows.min(axis=0), rows.max(axis=0))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.spread + other.spread + np.outer(apart, apart) * (self.n * other.n / n),
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """Mean squared error of a linear model on the rows behind these sums."""
        w = np.append(coefficients, -1.0)
        return max(float(w @ self.spread @ w) / self.n, 0.0) + float(w @ self.mean + intercept) ** 2

    def stand_in(self, spark: SparkSession, features: str, label: str) -> DataFrame:
        """A few rows with these means and co-moments. A column with one value is 0, so that it stays without a coefficient."""
        varies = self.low < self.high
        scale = np.sqrt(np.where(varies, np.diag(self.spread), 1.0) / self.n)
        scale[scale == 0] = 1.0
        size, turn = np.linalg.eigh(self.spread / self.n / np.outer(scale, scale))
        steps = (turn * np.sqrt(np.maximum(size, 0) * len(scale))).T * scale
        rows = np.concatenate([self.mean + steps, self.mean - steps])
        rows[:, :-1][:, ~varies[:-1]] = 0.0
        rows[:, -1] = rows[:, -1] if varies[-1] else self.mean[-1]
        return spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in rows], [features, label]).coalesce(1)


def total(parts: Iterable[Moments]) -> Moments:
    """The moments of all parts together, which must hold a row."""
    out = None
    for m in parts:
        out = m if out is None else out + m
    if out is None:
        raise ValueError("no rows to learn from")
    return out


def to_rows(found: dict[str, Moments]) -> pd.DataFrame:
    return pd.DataFrame([(k, m.n, m.mean, m.spread.ravel(), m.low, m.high) for k, m in found.items()],
                        columns=["part", "n", "mean", "spread", "low", "high"])


def from_row(r) -> Moments:
    mean = np.asarray(r["mean"], float)
    return Moments(int(r["n"]), mean, np.asarray(r["spread"], float).reshape(len(mean), -1),
                   np.asarray(r["low"], float), np.asarray(r["high"], float))


def merged(partial: DataFrame) -> dict[str, Moments]:
    """The moments of each part, from those that every task found; one small row per part reaches the driver."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return to_rows({rows["part"].iloc[0]: total(from_row(r) for _, r in rows.iterrows())})
    return {r["part"]: from_row(r) for r in partial.groupBy("part").applyInPandas(add, _SCHEMA).collect()}


def moments_by(df: DataFrame, part: str, features: str, label: str) -> dict[str, Moments]:
    """The moments of the vector column `features` and of `label` for each value of `part` (as text)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Moments] = {}
        for b in batches:
            if not b.num_rows:
                continue
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            rows = np.column_stack([x, b.column(2).to_numpy(zero_copy_only=False)])
            keys = b.column(0).to_numpy(zero_copy_only=False)
            for k in pd.unique(keys):
                m = Moments.of(rows[keys == k])
                found[k] = found[k] + m if k in found else m
        if found:
            yield pa.RecordBatch.from_pandas(to_rows(found), preserve_index=False)

    rows = df.select(df[part].cast("string").alias("part"), vector_to_array(features).alias("x"), df[label].cast("double").alias("y"))
    return merged(rows.mapInArrow(gather, _SCHEMA))
