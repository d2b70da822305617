"""Training and scoring jobs on the smallest tables: round trips between their outputs."""

from __future__ import annotations

import math

from flightlab.operators import models as MD
from flightlab.plans import prepare as PP
from flightlab.plans import score as SC
from flightlab.plans.common import raw_flights
from flightlab.plans.train import train_family, training_report
from flightlab.sources.workspace import new_run_folder


def test_monthly_holdout_error_pools_to_the_training_report(spark, tables):
    run = PP.run_preprocess(spark, tables)
    result = train_family(spark, run, MD.LINEAR, new_run_folder(spark, "test-drift"))
    report = training_report(result).first()
    monthly = SC.monthly_holdout_error(spark, raw_flights(spark, tables, with_record_id=True),
                                       run, result.bundle).collect()
    rows = sum(r["rows"] for r in monthly)
    pooled = math.sqrt(sum(r["rows"] * r["rmse"] ** 2 for r in monthly) / rows)
    mae = sum(r["rows"] * r["mae"] for r in monthly) / rows
    assert len({r["delivery_month"] for r in monthly}) == len(monthly) > 1
    assert rows == report["test_rows"]
    assert math.isclose(pooled, report["rmse"], rel_tol=1e-9)
    assert math.isclose(mae, report["mae"], rel_tol=1e-9)


def test_model_drift_report_columns(spark, tables):
    got = SC.model_drift_report(spark, tables)
    assert got.columns == ["delivery_month", "rows", "rmse", "mae", "mean_error",
                           "holdout_rmse", "cv_rmse", "rmse_vs_holdout"]
    rows = got.collect()
    total = sum(r["rows"] for r in rows)
    pooled = math.sqrt(sum(r["rows"] * r["rmse"] ** 2 for r in rows) / total)
    assert all(math.isclose(r["holdout_rmse"], pooled, rel_tol=1e-9) for r in rows)
    assert all(r["cv_rmse"] > 0 for r in rows)
