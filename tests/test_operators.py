"""Operators on small built rows, each checked against a plain-Python version."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest

from flightlab.operators import encode as EN
from flightlab.operators import impute as IM
from flightlab.operators import selection as SEL
from flightlab.operators import split as SP


def test_dense_ids_number_codes_in_order(spark):
    codes = [f"C{i:03d}" for i in random.Random(1).sample(range(500), 200)]
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(7)
    got = {r["code"]: r["id"] for r in EN.dense_ids(df, start=3).collect()}
    assert got == {c: i + 3 for i, c in enumerate(sorted(codes))}


def test_dictionary_and_encode_keep_every_row(spark):
    clean = spark.createDataFrame(
        [("SFO", "LAX", "AA"), ("LAX", "JFK", None), ("JFK", None, "UA"), ("SFO", "LAX", "AA")],
        "Origin string, Dest string, UniqueCarrier string")
    airports = EN.airport_dictionary(clean)
    assert sorted(map(tuple, airports.collect())) == [("JFK", 0), ("LAX", 1), ("SFO", 2)]
    carriers = EN.carrier_dictionary(clean)
    assert sorted(map(tuple, carriers.collect())) == [("AA", 0), ("UA", 1)]
    partial = spark.createDataFrame([("LAX", 0), ("SFO", 1)], "Origin string, id int")
    enc = EN.encode_airports(clean, partial, max_broadcast_rows=0)
    got = sorted((r["Origin"], r["Dest"], r["Origin_t"], r["Dest_t"]) for r in enc.collect())
    assert got == sorted([("SFO", "LAX", 1, 0), ("LAX", "JFK", 0, None), ("JFK", None, None, None),
                          ("SFO", "LAX", 1, 0)])


def test_merge_dictionary_keeps_saved_ids(spark):
    saved = spark.createDataFrame([("B", 0), ("D", 5)], "Origin string, id int")
    seen = spark.createDataFrame([("A",), ("B",), ("E",), ("C",)], "code string")
    got = sorted(map(tuple, EN.merge_dictionary(saved, seen, "Origin").collect()))
    assert got == [("A", 6, True), ("B", 0, False), ("C", 7, True), ("D", 5, False), ("E", 8, True)]


def test_fill_values_match_pandas(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        rows.append((rng.choice([1.0, 2.0, 3.0, None]), rng.choice([0.5, 7.25, float("nan"), None, 3.0]),
                     rng.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "Month double, DepDelay double, ArrDelay double")
    fills = IM.fill_map(IM.fit_fill_values(df, ["Month", "DepDelay"]))
    full = [r for r in rows if all(v is not None and not math.isnan(v) for v in r)]
    assert fills["DepDelay"] == pytest.approx(sum(r[1] for r in full) / len(full))
    counts = {}
    for r in full:
        counts[r[0]] = counts.get(r[0], 0) + 1
    best = max(counts.values())
    assert fills["Month"] == min(v for v, n in counts.items() if n == best)

    filled = IM.apply_fill(df, fills).collect()
    assert len(filled) == sum(1 for r in rows if r[2] is not None)
    for r in filled:
        assert r["Month"] is not None and not math.isnan(r["DepDelay"])


def test_fill_values_fail_without_complete_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None)], "Month double, ArrDelay double")
    with pytest.raises(Exception):
        IM.fit_fill_values(df, ["Month"]).collect()


def test_column_mode_ties_go_to_smallest(spark):
    counts = spark.createDataFrame([("m", 3.0, 4), ("m", 1.0, 4), ("m", 2.0, 1)],
                                   "column string, value double, n long")
    assert [tuple(r) for r in IM.column_mode(counts).collect()] == [("m", 1.0, 4)]


def test_label_correlation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    rows = [(float(a) if i % 17 else None, float(b) if i % 23 else None, 1.0)
            for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "DepDelay double, ArrDelay double, Flat double")
    out = {r["feature"]: r for r in SEL.label_correlation(df, ["DepDelay", "Flat"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if a is not None and b is not None]
    r = np.corrcoef(*zip(*pairs))[0, 1]
    assert out["DepDelay"]["pairs"] == len(pairs)
    assert out["DepDelay"]["r"] == pytest.approx(r)
    zeros = [(a or 0.0, b or 0.0) for a, b, _ in rows]
    assert out["DepDelay"]["r_nulls_zero"] == pytest.approx(np.corrcoef(*zip(*zeros))[0, 1])
    assert out["Flat"]["r"] is None and out["Flat"]["keep"]


def test_split_and_folds_are_stable_and_cover_rows(spark):
    rows = [(i, float(i % 5)) for i in range(2000)] + [(7, 2.0)]
    df = spark.createDataFrame(rows, "id long, v double")
    a = {tuple(r) for r in SP.assign_split(df, "id").collect()}
    b = {tuple(r) for r in SP.assign_split(df.repartition(5), "id").collect()}
    assert a == b
    train = sum(1 for r in a if r[2] == "train")
    assert 0.65 < train / len(a) < 0.75
    folds = SP.assign_folds(df, 5).collect()
    assert len(folds) == len(rows)
    assert {r["fold"] for r in folds} == set(range(5))
    assert len({r["fold"] for r in folds if r["id"] == 7}) == 1


def test_legacy_fill_fills_only_the_last_visited_column(spark):
    cols = ["Month", "DepDelay", "TaxiOut", "Distance", "ArrDelay"]
    last = "Distance"
    rows = [
        ("1", "2.5", "10", "300", "4"),
        ("2", None, "12", "200", "5"),
        ("3", "1.5", None, "100", "6"),
        ("4", "0.5", "8", None, "7"),
        (None, "3.5", "9", "250", "8"),
        ("5", "4.5", "11", "150", None),
        ("6", "abc", "7", "50", "9"),
    ]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    numeric = ["DepDelay", "TaxiOut", "Distance"]
    got = sorted(tuple(r) for r in IM.legacy_fill(text, numeric, last).collect())

    def num(v):
        try:
            return float(v)
        except (TypeError, ValueError):
            return None

    parsed = [tuple(num(v) for v in r) for r in rows]
    full = [r for r in parsed if None not in r]
    i = cols.index(last)
    if last in numeric:
        mean = sum(r[i] for r in full) / len(full)
        as_float = struct.unpack("f", struct.pack("f", mean))[0]
        parsed = [r[:i] + ((as_float if r[i] is None else r[i]),) + r[i + 1:] for r in parsed]
    want = sorted(r for r in parsed if None not in r)
    assert got == [tuple(pytest.approx(v) for v in r) for r in want]
    assert len(got) >= len(full)
