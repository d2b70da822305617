"""Training rows are divided into tasks of bounded size."""

from __future__ import annotations

from flightlab.operators import models as MD
from flightlab.plans import prepare as PP
from flightlab.plans import train as TR
from flightlab.plans.train import ROWS_PER_TASK, spread


def test_more_rows_get_more_tasks_not_larger_ones(spark):
    rows = 3 * ROWS_PER_TASK + 1
    df = spark.range(0, rows, 1, 2)
    assert spread(df, 1, rows).rdd.getNumPartitions() == 4
    assert spread(df, 1, 10).rdd.getNumPartitions() == 2
    assert spread(df, 1, rows).distinct().count() == rows


def test_rows_that_are_read_once_are_not_dealt_anew(spark, tables, scratch, monkeypatch):
    monkeypatch.setattr(TR, "ROWS_PER_TASK", 50)
    run = PP.run_preprocess(spark, tables)
    tasks = {}
    prepare = TR.prepare_sets

    def noted(*args, **kw):
        sets = prepare(*args, **kw)
        tasks[args[3]] = sets.persisted.rdd.getNumPartitions()
        return sets

    monkeypatch.setattr(TR, "prepare_sets", noted)
    TR.train_family(spark, run, MD.LINEAR, f"{scratch}/linear")
    assert tasks[MD.FOLDS[MD.LINEAR]] <= max(spark.sparkContext.defaultParallelism, 8)
