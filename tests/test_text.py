"""Text parsing helpers: missing spellings, numbers and HHMM clocks, on odd values."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightlab.functions import text as T

ODD = [None, "NA", "", " ", "12", " 12 ", "-3", "+4.5", ".5", "1e3", "abc", "12a", "0",
       "2400", "5", "00930", "na"]


def _one(spark, expr):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_null_if_missing(spark):
    got = _one(spark, T.null_if_missing("v"))
    assert got == [None if v in (None, "NA", "") else v for v in ODD]


def test_lenient_number(spark):
    got = _one(spark, T.lenient_number("v"))
    want = [None, None, None, None, 12.0, 12.0, -3.0, 4.5, 0.5, 1000.0, None, None, 0.0,
            2400.0, 5.0, 930.0, None]
    assert got == want


def test_clock_parts(spark):
    hours = _one(spark, T.clock_hour("v"))
    minutes = _one(spark, T.clock_minute("v"))
    clocks = {"12": (0, 12), "0": (0, 0), "2400": (24, 0), "5": (0, 5)}
    for v, h, m in zip(ODD, hours, minutes):
        assert (h, m) == clocks.get(v, (None, None)), v


def test_strict_number_fails_on_text(spark):
    df = spark.createDataFrame([("1",), (None,), ("x",)], "v string")
    with pytest.raises(PySparkException):
        df.select(T.strict_number("v", "v")).collect()
    ok = spark.createDataFrame([("1",), (None,)], "v string").select(T.strict_number("v"))
    assert [r[0] for r in ok.collect()] == [1.0, None]


def test_missing_or_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(T.missing_or_nan(F.col("v"))).collect()] == [False, True, True]


def _random_texts(n: int, seed: int = 7) -> list[str]:
    import random
    rng = random.Random(seed)
    alphabet = list("0123456789+-.eE dfxNaI") + ["\t", "\n", "\x0b", "\x01", "٣", " "]
    out = ["NaN", "Infinity", "-inf", "1.5d", "0x1p3", "1e", "e5", ".e5", "1.e5", "12\n", "\t7\t"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))))
    return out


def test_number_and_clock_checks_match_their_patterns(spark):
    import re
    texts = _random_texts(4000)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", T.is_number("v"), T.lenient_number("v"), T.is_clock("v")).collect()
    number = re.compile(T.NUMBER_PATTERN.strip("^$"), re.ASCII)
    clock = re.compile(T.CLOCK_PATTERN.strip("^$"), re.ASCII)
    for v, is_num, value, is_clk in rows:
        want = number.fullmatch(v) is not None
        assert is_num == want, repr(v)
        assert value == (float(v) if want else None), repr(v)
        assert is_clk == (clock.fullmatch(v) is not None), repr(v)
