"""Linear models that are fitted from sums: how often they read the rows, and what they select."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flightlab.operators import features as FT
from flightlab.operators import models as MD
from flightlab.operators import selection as SEL
from flightlab.plans.common import cleaned, saved_table


def test_tuning_a_linear_model_reads_each_row_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(v):
        reads.add(1)
        return v

    r = np.random.default_rng(1)
    rows = [(*map(float, x), 7.3, float(x @ [1, 2] + e), i % 5) for i, (x, e) in enumerate(zip(r.normal(2, 1, (60, 2)), r.normal(0, 1, 60)))]
    df = spark.createDataFrame(rows, "a double, b double, same double, label double, fold int").withColumn(
        "label", counted.asNondeterministic()("label"))
    fam = MD.linear_family(["a", "b", "same"], normalize=False, label="label")
    tuned = MD.cross_validator(fam, 5, "label").fit(MD.with_vectors(fam, df, ["label", "fold"]))
    assert reads.value == len(rows)
    assert len(tuned.avgMetrics) == 12 and 0.5 < min(tuned.avgMetrics) < 1.5
    assert tuned.bestModel.coefficients[2] == 0


def test_features_of_every_month_are_those_of_its_own_past(spark, tables):
    parsed = FT.parsed_features(cleaned(spark, tables), keep=[F.col("Month").alias("part")])
    got = SEL.kept_features_before(parsed, "part", ["0", "2", "5"])
    for start, kept in got.items():
        assert kept == SEL.kept_features(SEL.label_correlation(parsed.where(F.col("part") < start))), start


def test_parsed_flights_give_the_same_feature_table(spark, tables):
    clean = cleaned(spark, tables)
    codes = [saved_table(spark, tables, n) for n in ("airport_ids", "carrier_ids")]
    want, got = FT.feature_table(clean, *codes), FT.encoded_features(FT.parsed_features(clean), *codes)
    assert got.columns == want.columns and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
