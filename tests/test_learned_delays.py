"""Mean-delay codes, delay ranges and monthly promotion, recomputed from their own outputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from flightlab.plans import delay_codes as DC
from flightlab.plans import intervals as IV


def test_codes_get_the_mean_delay_of_other_folds(spark, scratch):
    r = random.Random(2)
    rows = [(r.choice(["AAA", "BBB", None]), r.choice(["AAA", f"D{i}"]), "x", float(r.randrange(-20, 90))) for i in range(300)]
    flights = spark.createDataFrame(rows + rows[:40], "Origin string, Dest string, UniqueCarrier string, ArrDelay double")
    got = DC.learn_delay_codes(flights, f"{scratch}/codes").collect()
    assert len(got) == 340 and {g["split"] for g in got} == {"train", "test"}
    learned = [g for g in got if g["split"] == "train"]
    for g in got:
        rest = [x for x in learned if g["split"] == "test" or x["fold"] != g["fold"]]
        for c in DC.CODE_COLUMNS:
            same = [x["ArrDelay"] for x in rest if g[c] is not None and x[c] == g[c]] or [x["ArrDelay"] for x in rest]
            assert g[c + "_delay"] == pytest.approx(sum(same) / len(same))
    saved = {(s["column"], s["code"]): s["delay"] for s in spark.read.parquet(f"{scratch}/codes/delays").collect()}
    assert saved[None, None] == pytest.approx(sum(x["ArrDelay"] for x in learned) / len(learned))
    assert all(saved["Origin", g["Origin"]] == pytest.approx(g["Origin_delay"]) for g in got if g["split"] == "test" and g["Origin"])
    assert spark.read.parquet(f"{scratch}/codes/comparison").count() == 2


def test_ranges_hold_nine_of_ten_and_widen_with_the_noise(spark, scratch):
    r = random.Random(7)
    rows = [(x := r.uniform(0, 100), 10 * x + r.gauss(0, 1 + x)) for _ in range(12_000)]
    table = spark.createDataFrame(rows, "a double, ArrDelay double").withColumn("test", F.rand(1) < 0.3).persist()
    IV.learn_intervals(table.where("NOT test").drop("test"), ["a"], f"{scratch}/saved")
    changed = table.where("test").withColumn("ArrDelay", F.lit(0.0))
    got = IV.predict_intervals(table.where("test"), f"{scratch}/saved", ["a", "ArrDelay"]).collect()
    inside = sum(g["lower"] <= g["ArrDelay"] <= g["upper"] for g in got) / len(got)
    assert abs(inside - 0.9) < 0.01 + 1.5 / len(got) ** 0.5
    low, high = ([g["upper"] - g["lower"] for g in got if a <= g["a"] < a + 20] for a in (0, 80))
    assert sum(low) / len(low) < 0.6 * sum(high) / len(high)
    assert sorted(g["upper"] for g in got) == sorted(
        g["upper"] for g in IV.predict_intervals(changed, f"{scratch}/saved", ["ArrDelay"]).collect())
