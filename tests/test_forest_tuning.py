"""Tuning of random forests: how many are grown, and what each grid point scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator

from flightlab.operators import models as MD


def test_one_forest_serves_all_depths_with_the_scores_of_separate_fits(spark, monkeypatch):
    r = np.random.default_rng(3)
    x = r.integers(0, 40, (600, 4)).astype(float)
    y = x[:, 0] * (x[:, 1] > 20) + 5 * x[:, 2] + r.normal(0, 3, 600)
    df = spark.createDataFrame([(*map(float, a), float(b), i % 2) for i, (a, b) in enumerate(zip(x, y))],
                               "a double, b double, c double, d double, label double, fold int").coalesce(2)
    fam = MD.forest_family(["a", "b", "c", "d"], label="label", trees=(2, 5), depths=(1, 3, 6), bins=(8,))
    rows = MD.with_vectors(fam, df, ["label", "fold"]).cache()
    separate = CrossValidator(estimator=fam.pipeline.getStages()[-1], estimatorParamMaps=fam.grid,
                              evaluator=MD.rmse_evaluator("label"), numFolds=2, foldCol="fold").fit(rows)
    fits, fit = [], RandomForestRegressor._fit
    monkeypatch.setattr(RandomForestRegressor, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    tuned = MD.cross_validator(fam, 2, "label").fit(rows)
    assert len(fits) == 2 * 2 + 1
    np.testing.assert_allclose(tuned.avgMetrics, separate.avgMetrics, rtol=1e-9)
    assert tuned.bestModel.toDebugString.split("\n", 1)[1] == separate.bestModel.toDebugString.split("\n", 1)[1]
