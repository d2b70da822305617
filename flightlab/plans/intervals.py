"""Predicted delays with a range that holds the true delay nine times out of ten.

The range comes from how far a forest missed on training rows that it had not seen. Flights with similar predictions share
a range, so the often well predicted punctual flights get narrower ones than those with long delays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import models as MD
from flightlab.operators import vectors as V
from flightlab.operators.split import hash_unit
from flightlab.plans import prepare as PP
from flightlab.plans.train import prepare_sets
from flightlab.sources.tables import save_table
from flightlab.sources.workspace import new_run_folder

COVERED = 0.90
UNSEEN_SHARE = 0.25  # of the training rows, kept from the forest to learn the ranges
GROUPS = 10
_ACCURACY = 10_000  # percentiles are off by at most 1 / 10,000 in rank


def _group(starts: Sequence[float]) -> Column:
    """The group of a prediction: how many groups after the first start at or below it."""
    return sum((F.when(F.col("prediction") >= s, 1).otherwise(0) for s in starts[1:]), F.lit(0))


def learn_intervals(train: DataFrame, features: Sequence[str], folder: str, label: str = spec.LABEL) -> None:
    """Fit a forest and the ranges of its errors on labelled rows without gaps; save both in `folder`.

    Equal rows are either all seen by the forest or all kept from it.
    """
    unseen = hash_unit([*features, label], "intervals") < UNSEEN_SHARE
    Pipeline(stages=[V.assembler(features), MD.plain_forest(label)]).fit(train.where(~unseen)).write().save(f"{folder}/forest")
    missed = save_table(MD.score(PipelineModel.load(f"{folder}/forest"), train.where(unseen), [label]), f"{folder}/unseen")
    edges, n = missed.agg(F.percentile_approx("prediction", [i / GROUPS for i in range(GROUPS)], _ACCURACY), F.count(F.lit(1))).first()
    starts = sorted(set(edges or []))
    # A new flight is one more draw among a group's errors, which moves the outer ranks outwards a little.
    outside = max(0.0, (1 - COVERED) / 2 - 1 / max(1, n / GROUPS) / 2)
    error = F.col(label) - F.col("prediction")
    ranges = missed.groupBy(_group(starts).alias("group")).agg(
        F.percentile_approx(error, [outside, 1 - outside], _ACCURACY).alias("e"))
    ranges.select(F.element_at(F.array(*map(F.lit, starts)), F.col("group") + 1).alias("starts_at"),
                  F.col("e")[0].alias("below"), F.col("e")[1].alias("above")).write.parquet(f"{folder}/ranges")


def predict_intervals(table: DataFrame, folder: str, keep: Sequence[str]) -> DataFrame:
    """`keep` columns, prediction, lower and upper, from what `learn_intervals` saved."""
    ranges = table.sparkSession.read.parquet(f"{folder}/ranges").orderBy("starts_at").collect()  # GROUPS rows at most
    of = _group([r["starts_at"] for r in ranges]) + 1
    errors = {c: F.element_at(F.array(*[F.lit(r[c]) for r in ranges]), of) for c in ("below", "above")}
    scored = MD.score(PipelineModel.load(f"{folder}/forest"), table, keep)
    return scored.withColumns({"lower": F.col("prediction") + errors["below"], "upper": F.col("prediction") + errors["above"]})


def delay_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Test flights with their predicted arrival delay and its 90 percent range."""
    folder = new_run_folder(spark, "delay-intervals")
    sets = prepare_sets(spark, PP.run_preprocess(spark, tables), folder, MD.FOLDS[MD.FOREST])
    try:
        learn_intervals(sets.train, sets.features, f"{folder}/saved")
        return predict_intervals(sets.test, f"{folder}/saved", [spec.LABEL])
    finally:
        sets.release()
