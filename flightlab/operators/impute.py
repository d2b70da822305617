"""Fill values learned from complete rows, and their application.

A row is complete when none of its columns, the label included, is null or NaN.
Numeric features are filled with their complete-row mean, categorical ones with their
complete-row mode (ties to the smallest value). Means are one aggregation; modes are
one unpivot and one grouped count, partially aggregated per task, so a hot value never
lands in one task as raw rows. The label is never filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions.text import lenient_number, missing_or_nan


class NoCompleteRowsError(ValueError):
    """No row is complete, so no fill value can be learned."""


def feature_columns(df: DataFrame, label: str = spec.LABEL, exclude: Sequence[str] = ()) -> list[str]:
    """Every column but the label and helper columns, in table order."""
    return [c for c in df.columns if c != label and c not in exclude]


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null or NaN in any of `columns` (default: all columns)."""
    cols = list(df.columns) if columns is None else list(columns)
    cond: Column | None = None
    for c in cols:
        ok = ~missing_or_nan(c)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def complete_row_means(df: DataFrame, numeric: Sequence[str], check: bool = True) -> DataFrame:
    """One row per numeric column: column, mean over complete rows, rows (complete count)."""
    full = complete_rows(df)
    wide = full.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(numeric)])
    if check:
        _require_complete(wide)
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("double").alias("mean"))
                      for i, c in enumerate(numeric)])
    return wide.select(F.inline(items), F.col("_n").alias("rows"))


def _require_complete(wide: DataFrame) -> None:
    if wide.select("_n").first()["_n"] == 0:
        raise NoCompleteRowsError("no row is complete in every column; cannot learn fill values")


def value_counts(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Complete rows only: one row per (column, value) with n, the number of rows."""
    full = complete_rows(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in categorical])
    return (full.select(F.inline(pairs)).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def column_mode(counts: DataFrame) -> DataFrame:
    """Per column, the value with the largest n, ties to the smallest value."""
    best = F.max_by(F.struct("value", "n"), F.struct(F.col("n"), -F.col("value")))
    return counts.groupBy("column").agg(best.alias("b")).select("column", "b.value", "b.n")


def fit_fill_values(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = spec.LABEL,
    role=spec.feature_role,
) -> DataFrame:
    """One row per feature: column, role ('numeric' or 'categorical') and fill.

    Learned on the complete rows of `df`; fails with NoCompleteRowsError if there are none.
    """
    feats = feature_columns(df, label) if features is None else list(features)
    numeric = [c for c in feats if role(c) == "numeric"]
    categorical = [c for c in feats if role(c) == "categorical"]
    # One aggregation gives the complete-row count and every mean; its single row comes
    # to the driver, so the check costs no extra pass over `df`.
    wide = complete_rows(df).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(numeric)]).first()
    if wide["_n"] == 0:
        raise NoCompleteRowsError("no row is complete in every column; cannot learn fill values")
    parts = []
    if numeric:
        means = [(c, "numeric", float(wide[f"_m{i}"])) for i, c in enumerate(numeric)]
        parts.append(df.sparkSession.createDataFrame(means, "column string, role string, fill double"))
    if categorical:
        parts.append(column_mode(value_counts(df, categorical))
                     .select("column", F.lit("categorical").alias("role"), F.col("value").alias("fill")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_map(fills: DataFrame) -> dict[str, float]:
    """The fill values as a dict (one small row per feature reaches the driver)."""
    return {r["column"]: float(r["fill"]) for r in fills.collect()}


def apply_fill(df: DataFrame, fills: dict[str, float], label: str = spec.LABEL,
               drop_unlabelled: bool = True) -> DataFrame:
    """Replace null or NaN features with their fill value; optionally drop unlabelled rows.

    Present values are unchanged and the label is never filled.
    """
    out = df
    if drop_unlabelled and label in df.columns:
        out = out.where(~missing_or_nan(label))
    cols = []
    for c in out.columns:
        if c in fills and c != label:
            cols.append(F.when(missing_or_nan(c), F.lit(fills[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


# --- The original training fill, kept for comparing with old reports -------------------

def legacy_fill(text: DataFrame, numeric: Sequence[str], last: str = "UniqueCarrier_t") -> DataFrame:
    """Training rows as the original fill step produced them, from a text feature table.

    The original step parsed numeric features as 32-bit floats and meant to fill every
    feature, but each pass restarted from the unfilled rows, so only the `last` column it
    visited was filled (the carrier id, for the features that pruning usually keeps): with
    its complete-row mean when numeric, otherwise with a word that later parsed as null.
    Every column was then parsed as double and any row with a null or NaN was dropped. The
    result is therefore the complete rows, plus the rows whose only gap is in that last
    column when it is numeric.
    """
    present = list(text.columns)
    num = [c for c in numeric if c in present]
    parsed = text.select(*[
        (lenient_number(c).cast("float") if c in num else F.col(c)).alias(c) for c in present
    ])
    out = parsed
    if last in num:
        mean = complete_rows(parsed).agg(F.avg(last)).first()[0]
        if mean is not None:
            out = out.withColumn(last, F.when(missing_or_nan(last), F.lit(mean).cast("float"))
                                 .otherwise(F.col(last)))
    as_double = out.select(*[
        (F.col(c).cast("double") if c in num else lenient_number(c)).alias(c) for c in present
    ])
    return complete_rows(as_double)
