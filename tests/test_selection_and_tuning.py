"""Which features are kept, and what cross-validation reports for every grid point."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from test_model_jobs import _descend

from flightlab import spec
from flightlab.operators import impute as IM
from flightlab.operators import models as MD
from flightlab.operators import selection as SEL
from flightlab.operators.vectors import FEATURES
from flightlab.plans import modeling as MO
from flightlab.plans import prepare as PP
from flightlab.plans.train import prepare_sets


def test_kept_features_at_the_limit(spark):
    label = [0, 0, 2, 1, -2, -1]
    columns = {"tenth": [2, -2, 1, -1, 0, 0],  # r is exactly 0.10
               "weaker": [2, -2, 1, -1, 1, -1], "inverse": [-v for v in label], "constant": [7] * 6, "unrelated": [1, 1, 0, 0, 0, 0]}
    # Multiples of 60 keep all running means of six rows exact.
    rows = [tuple(60.0 * v for v in r) + (3.0,) for r in zip(*columns.values(), label)]
    table = spark.createDataFrame(rows, [*columns, "label", "code"]).coalesce(1)
    report = SEL.label_correlation(table, list(columns), "label")
    r = {row["feature"]: row["r"] for row in report.collect()}
    assert r["tenth"] == 0.1 and r["inverse"] == -1 and r["constant"] is None
    kept = SEL.kept_features(report)
    assert kept == [c for c in columns if r[c] is None or abs(r[c]) >= 0.1]
    assert {"tenth", "inverse", "constant"} <= set(kept) and "weaker" not in kept
    assert SEL.prune_features(table, kept, list(columns)).columns == [*kept, "label", "code"]


def test_more_features_need_no_more_sums(spark):
    table = spark.createDataFrame([(1.0, 2.0, 3.0)], "a double, b double, label double")

    def sums(features):
        return SEL.label_correlation(table, features, "label")._jdf.queryExecution().analyzed().toString().count("regr_s")

    assert sums(["a", "b"]) == sums(["a"]) > 0


def test_correlations_without_rows(spark):
    table = spark.createDataFrame([], "a double, b double, label double")
    rows = SEL.label_correlation(table, ["a", "b"], "label").collect()
    assert [(r["feature"], r["pairs"], r["r"], r["keep"]) for r in rows] == [("a", 0, None, True), ("b", 0, None, True)]


def test_the_label_is_no_feature(spark, tables):
    table = PP.pruned_feature_table(spark, tables)
    features = IM.feature_columns(table)
    assert features == table.columns[:-1] and spec.LABEL not in features and set(spec.CATEGORICAL_FEATURES) <= set(features)
    assert IM.feature_columns(table, exclude=["Origin"]) == [c for c in features if c != "Origin"]


def test_previewed_labels_are_those_of_twenty_training_rows(spark, tables, scratch):
    shown = Counter(r[0] for r in MO.label_preview(spark, tables).collect())
    sets = prepare_sets(spark, PP.run_preprocess(spark, tables), scratch, MD.FOLDS[MD.LINEAR])
    trained = Counter(r[0] for r in sets.train.select(spec.LABEL).collect())
    sets.release()
    assert shown.total() == 20 and shown <= trained


def _folded(spark, rows, folds):
    r = np.random.default_rng(4)
    x = r.normal(3, [1, 2, 4], (rows, 3))
    y = x @ [2, -1, 0.2] + np.sin(x[:, 0]) + r.normal(0, 1, rows) + 5
    fold = np.arange(rows) % folds
    df = spark.createDataFrame([(*map(float, a), float(b), int(f)) for a, b, f in zip(x, y, fold)],
                               "a double, b double, c double, label double, fold int").coalesce(1)
    return x, y, fold, df


def test_linear_scores_equal_a_separate_solver(spark):
    x, y, fold, df = _folded(spark, 150, 3)
    fam = MD.linear_family(["a", "b", "c"], normalize=False, label="label")
    rows = MD.with_vectors(fam, df, ["label", "fold"]).persist()
    tuned = MD.cross_validator(fam, 3, "label").fit(rows)
    got = MD.grid_scores(spark, fam, tuned.avgMetrics).collect()
    rows.unpersist()
    assert len({g[:3] for g in got}) == 12
    for g in got:
        errors = []
        for f in range(3):
            w, b = _descend(x[fold != f], y[fold != f], g["reg_param"], g["elastic_net_param"], g["fit_intercept"])
            errors.append(np.sqrt(np.mean((x[fold == f] @ w + b - y[fold == f]) ** 2)))
        assert abs(g["avg_rmse"] - np.mean(errors)) < 1e-7 * np.mean(errors), g


def test_forest_scores_belong_to_their_grid_points(spark):
    _, y, fold, df = _folded(spark, 80, 2)
    fam = MD.forest_family(["a", "b", "c"], label="label")
    rows = MD.with_vectors(fam, df, ["label", "fold"]).persist()
    tuned = MD.cross_validator(fam, 2, "label", parallelism=8).fit(rows)
    got = MD.grid_scores(spark, fam, tuned.avgMetrics).collect()
    assert {g[:3] for g in got} == {(t, d, b) for t in (5, 20, 50) for d in (2, 5, 10) for b in (5, 10, 20)} and len(got) == 27
    for g in (got[0], got[13], got[26]):
        errors = []
        for f in range(2):
            forest = RandomForestRegressor(featuresCol=FEATURES, labelCol="label", seed=spec.MODEL_SEED, numTrees=g["num_trees"],
                                           maxDepth=g["max_depth"], maxBins=g["max_bins"], featureSubsetStrategy="onethird")
            scored = forest.fit(rows.where(f"fold != {f}")).transform(rows.where(f"fold = {f}")).select("prediction", "label")
            errors.append(np.sqrt(np.mean([(p - t) ** 2 for p, t in scored.collect()])))
        assert abs(g["avg_rmse"] - np.mean(errors)) < 1e-9
    rows.unpersist()
