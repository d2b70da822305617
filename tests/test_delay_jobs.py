"""Delay reports and checked deliveries on small built flights, and percentiles against exact ranks."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from flightlab import spec
from flightlab.plans import percentiles as PC
from flightlab.plans import quarantine as QU

GOOD = {"Year": "2023", "Month": "3", "DayofMonth": "1", "DayOfWeek": "3", "CRSDepTime": "1000", "CRSArrTime": "1200",
        "DepTime": "1000", "UniqueCarrier": "AA", "FlightNum": "1", "TailNum": "N1", "CRSElapsedTime": "120", "DepDelay": "0",
        "Origin": "AAA", "Dest": "BBB", "Distance": "500", "TaxiOut": "10", "Cancelled": "0", "ArrDelay": "5"}


def _flights(spark, changes, files=None):
    rows = [(files[i] if files else "f", datetime.datetime(2023, 4, 1), *[(GOOD | c).get(n) for n in spec.RAW_FLIGHT_COLUMNS])
            for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, "batch_file string, arrived_at timestamp, "
                                 + ", ".join(f"{c} string" for c in spec.RAW_FLIGHT_COLUMNS))


def test_each_rule_sets_its_rows_aside(spark, scratch):
    bad = {"date": [{"DayofMonth": "32"}, {"DayOfWeek": "4"}, {"Year": None}], "clock": [{"DepTime": "2401"}, {"ArrTime": "x"}, {"CRSArrTime": "1060"}],
           "number": [{"Distance": "?"}], "code": [{"Origin": "aaa"}, {"Dest": "BBB "}, {"UniqueCarrier": None}, {"Origin": "AAA\n"}],
           "flag": [{"Cancelled": "2"}, {"Cancelled": None}]}
    good = [{}, {"DepTime": "2400"}, {"DepTime": "NA", "ArrDelay": ""}, {"Cancelled": "1.0"}]
    raw = _flights(spark, good + sum(bad.values(), []) + [{"Origin": "?", "Cancelled": "x"}] + [{}],
                   ["in/a b.csv"] * (len(good) + 14) + ["in/b.csv"])
    checked = QU.CheckedDeliveries(spark, f"{scratch}/checked")
    checked.load(raw.where("batch_file = 'in/b.csv'"))
    for _again in range(2):
        checked.load(raw)
    report = {r["batch_file"]: r for r in checked.report().collect()}
    assert report["in/a b.csv"][1:] == (18, 4, 14, 3, 3, 1, 5, 3) and report["in/b.csv"][1:] == (1, 1, 0, 0, 0, 0, 0, 0)
    back = checked.accepted().unionByName(checked.quarantined().drop("broken_rules")).select(*raw.columns)
    assert back.exceptAll(raw).isEmpty() and back.count() == raw.count()
    assert checked.quarantined().where("Origin = '?'").first()["broken_rules"] == ["code", "flag"]


def test_percentiles_keep_their_rank_error_in_any_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(PC, "SKETCH_SIZE", 400)
    r = random.Random(3)
    flights = [{"Month": str(r.randrange(1, 4)), "Dest": r.choice(["BBB", "CCC"]), "ArrDelay": str(int(r.expovariate(0.05)) - 15)}
               for _ in range(20_000)] + [{"Dest": None}, {"ArrDelay": "?"}, {"Month": "13"}, {"Cancelled": "1"}, {"Dest": "one", "Month": "2"}]
    raw = _flights(spark, flights, [f"d{i % 5}" for i in range(len(flights))]).persist()
    store = PC.DelaySummaries(spark, f"{scratch}/summaries")
    for file in ("d3", "d0", "d4", "d0", "d2", "d1"):  # one of them comes twice
        store.add(raw.where(F.col("batch_file") == file))
    exact = defaultdict(list)
    for f in flights[:20_000]:
        for month in range(int(f["Month"]), 4):
            exact[f["Dest"], f"2023-0{month}"].append(int(f["ArrDelay"]))
    got = {(g["Dest"], g["month"]): g for g in store.percentiles().collect()}
    assert got.pop(("one", "2023-02"))[2:] == (1, 5, 5, 5) and set(got) == set(exact)
    for key, delays in exact.items():
        assert got[key]["flights"] == len(delays) and got[key]["p50"] <= got[key]["p90"] <= got[key]["p95"]
        for name, q in PC.PERCENTILES.items():
            value = got[key][name]
            assert sum(d < value for d in delays) / len(delays) <= q + 0.01 <= sum(d <= value for d in delays) / len(delays) + 0.02
    assert len([f for f in os.listdir(f"{scratch}/summaries") if f.startswith("summaries")]) == 1
    assert store.read().groupBy("Dest", "month").count().where("count > 1").isEmpty()
