"""Model families, saved bundles, scoring and dictionary refresh."""

from __future__ import annotations

import numpy as np
import pytest

from flightlab.operators import models as MD
from flightlab.operators import vectors as V
from flightlab.plans import dictionaries as DI
from flightlab.plans import modeling as MO
from flightlab.plans import prepare as PP
from flightlab.plans import score as SC
from flightlab.plans.common import cleaned, saved_table
from flightlab.plans.train import train_family
from flightlab.sources.workspace import new_run_folder, remove_run_folders

SMALL_GRIDS = {MD.LINEAR: {}, MD.FOREST: {"trees": (5,), "depths": (5,), "bins": (20,)}, MD.BOOSTED: {}}


@pytest.fixture(scope="module")
def run(spark, tables):
    return PP.run_preprocess(spark, tables)


def test_saved_model_scores_unlabelled_rows_and_refuses_bad_text(spark, run, scratch):
    folder = new_run_folder(spark, "test-predict")
    bundle = train_family(spark, run, MD.LINEAR, folder).bundle
    columns = [*bundle.features, bundle.label]
    rows = [tuple("1.5" for _ in columns), (*["2"] * len(bundle.features), None), (None, *["3"] * len(bundle.features))]
    schema = ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(rows, schema).write.option("header", "true").csv(f"{scratch}/rows")
    got = SC.predict_files(spark, f"{folder}/bundle", f"{scratch}/rows", f"{scratch}/out")
    assert got.where("prediction is not null").count() == 3
    spark.createDataFrame([("x1", *["1"] * len(bundle.features))], schema).write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(Exception):
        SC.predict_files(spark, f"{folder}/bundle", f"{scratch}/bad", f"{scratch}/out2")


def _descend(x, y, strength, mix, intercept=True):
    """Elastic net by coordinate descent on standardised columns; Spark scales penalties likewise."""
    mean, sd, my, sy = x.mean(axis=0) * intercept, x.std(axis=0), y.mean() * intercept, y.std()
    use = sd > 0
    z, t = (x[:, use] - mean[use]) / sd[use], (y - my) / sy
    gram, b, n = z.T @ z / len(y), z.T @ t / len(y), use.sum()
    l1, l2, w = strength * mix / sy, strength * (1 - mix) / sy, np.zeros(use.sum())
    for _ in range(200_000):
        old = w.copy()
        for j in range(n):
            r = b[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(r) * max(abs(r) - l1, 0) / (gram[j, j] + l2)
        if np.abs(w - old).max() < 1e-13:
            break
    out = np.zeros(x.shape[1])
    out[use] = w * sy / sd[use]
    return out, my - out @ mean


def test_elastic_net_reaches_its_optimum(spark, tables):
    larger = tables.replace("sf0.001", "sf0.01")
    got = {r["term"]: r["coefficient"] for r in MO.linear_fit_elastic_net(spark, larger).collect()}
    rows = MO.impute_features(spark, larger)
    names = [c for c in rows.columns if c != "ArrDelay"]
    data = rows.select(*names, "ArrDelay").toPandas().to_numpy(float)
    x = data[:, :-1] / np.maximum(np.abs(data[:, :-1]).sum(axis=1, keepdims=True), 1e-300)
    want, intercept = _descend(x, data[:, -1], 0.01, 0.5)
    largest = np.abs(want).max()
    np.testing.assert_allclose([got[n] for n in names], want, rtol=1e-3, atol=1e-4 * largest)
    assert abs(got["intercept"] - intercept) < 1e-3 * abs(intercept) + 1e-4 * largest


def test_refreshing_dictionaries_twice_changes_nothing_more(spark, tables, scratch):
    paths = [f"{scratch}/{n}" for n in ("airport_ids", "carrier_ids")]
    saved = {}
    for path in paths:
        table = saved_table(spark, tables, path.rsplit("/", 1)[1])
        table.write.parquet(path)
        saved[path] = set(map(tuple, table.collect()))
    first = DI.refresh_dictionaries(spark, cleaned(spark, tables), *paths)
    second = DI.refresh_dictionaries(spark, cleaned(spark, tables), *paths)
    assert first.where("is_new").count() > 0 == second.where("is_new").count()
    assert set(map(tuple, first.drop("is_new").collect())) == set(map(tuple, second.drop("is_new").collect()))
    for path in paths:
        now = spark.read.parquet(path).collect()
        assert saved[path] <= set(map(tuple, now))
        assert sorted(r["id"] for r in now) == list(range(len(now)))


def test_scaled_vectors_sum_to_one(spark):
    nan = float("nan")
    rows = V.l1_normalize(spark.createDataFrame(
        [(1.0, -3.0, 1.0), (0.0, 0.0, 2.0), (None, 2.0, 3.0)], "a double, b double, ArrDelay double"), ["a", "b"]).collect()
    np.testing.assert_equal([r["norm_features"] for r in rows], [[0.25, -0.75], [0, 0], [nan, nan]])


def test_run_folders_are_removed(spark):
    folder = new_run_folder(spark, "test-removal")
    spark.range(3).write.parquet(folder)
    assert remove_run_folders(spark) >= 1
    with pytest.raises(Exception):
        spark.read.parquet(folder)
