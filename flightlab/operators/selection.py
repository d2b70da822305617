"""Correlation-based selection of numeric features.

All correlations are computed in one aggregation over the table (one scan), grouped by
feature, with the online co-moment aggregates `regr_sxx`, `regr_syy` and `regr_sxy`, which
are partially aggregated per task. The ten-row decision table is the only thing read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import features as FT


def _r(y, x):
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def label_correlation(
    table: DataFrame,
    features: Sequence[str] = spec.NUMERIC_FEATURES,
    label: str = spec.LABEL,
    min_abs_r: float = spec.MIN_ABS_CORRELATION,
) -> DataFrame:
    """One row per feature: pairs, pairwise r, r with nulls as zero, and keep.

    r uses rows where the feature and the label are both non-null; it is null with
    fewer than two pairs or zero variance on either side. r_nulls_zero counts a null
    on either side as 0. keep is true when r is null or abs(r) >= `min_abs_r`.
    """
    y, x = F.col("y"), F.col("x")
    y0, x0 = F.coalesce(y, F.lit(0.0)), F.coalesce(x, F.lit(0.0))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c in enumerate(features)])
    # Grouped by feature, ten features need no more sums than one; with all side by side this took twice as long.
    found = table.select(F.col(label).cast("double").alias("y"), F.inline(pairs)).groupBy("i").agg(
        F.regr_count(y, x).cast("long").alias("pairs"), _r(y, x).alias("r"), _r(y0, x0).alias("r_nulls_zero"))
    names = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("feature")) for i, c in enumerate(features)])
    out = table.sparkSession.range(1).select(F.inline(names)).join(F.broadcast(found), "i", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).alias("pairs"), "r", "r_nulls_zero")
    return out.withColumn("keep", F.col("r").isNull() | (F.abs("r") >= F.lit(min_abs_r)))


def kept_features_before(table: DataFrame, when: str, starts: Sequence[str], features: Sequence[str] = spec.NUMERIC_FEATURES,
                         label: str = spec.LABEL, min_abs_r: float = spec.MIN_ABS_CORRELATION) -> dict[str, list[str]]:
    """For each of `starts`, the features that `label_correlation` keeps for the rows with a smaller `when`.

    One pass gathers the sums of each `when`; those of longer times are added up from them.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in features])
    y, x = F.col("y"), F.col("x")
    sums = (table.select(F.col(when).alias("part"), F.col(label).alias("y"), F.inline(pairs)).where("x is not null and y is not null")
            .groupBy("part", "feature").agg(F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
                                            *[f(y, x).alias(f.__name__) for f in (F.regr_sxx, F.regr_sxy, F.regr_syy)])).collect()
    out = {}
    for start in starts:
        out[start] = []
        for c in features:
            parts = [r for r in sums if r["feature"] == c and r["part"] < start]
            n = sum(r["n"] for r in parts)
            means = [sum(r["n"] * r[v] for r in parts) / max(n, 1) for v in "xy"]
            sxx, sxy, syy = (sum(r[f"regr_s{a}{b}"] + r["n"] * (r[a] - means["xy".index(a)]) * (r[b] - means["xy".index(b)])
                                 for r in parts) for a, b in ("xx", "xy", "yy"))
            if not sxx * syy > 0 or abs(sxy / (sxx * syy) ** 0.5) >= min_abs_r:
                out[start].append(c)
    return out


def kept_features(correlation: DataFrame) -> list[str]:
    """Names of the features the decision table keeps (reads back one row per feature)."""
    return [r["feature"] for r in correlation.where("keep").select("feature").collect()]


def prune_features(
    table: DataFrame,
    kept_numeric: Sequence[str],
    numeric: Sequence[str] = spec.NUMERIC_FEATURES,
) -> DataFrame:
    """Drop the numeric features not in `kept_numeric`; all other columns stay, in order."""
    dropped = set(numeric) - set(kept_numeric)
    return table.select(*[c for c in table.columns if c not in dropped])


# --- DuckDB reference queries -------------------------------------------------------

def _corr_sql(x: str, y: str) -> str:
    sxy = f"regr_sxy({y}, {x})"
    den = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return f"CASE WHEN {den} > 0 THEN {sxy} / {den} END"


LABEL_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(regr_count(ArrDelay, {c}) AS BIGINT) AS pairs, "
    f"{_corr_sql(c, 'ArrDelay')} AS r, "
    f"{_corr_sql(f'coalesce({c}, 0)', 'coalesce(ArrDelay, 0)')} AS r_nulls_zero, "
    f"({_corr_sql(c, 'ArrDelay')}) IS NULL OR abs({_corr_sql(c, 'ArrDelay')}) >= "
    f"{spec.MIN_ABS_CORRELATION} AS keep FROM ({FT.FEATURE_TABLE_SQL}) f"
    for c in spec.NUMERIC_FEATURES
)
