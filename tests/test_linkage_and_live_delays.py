"""Linking flights of two sources, and hourly delays from a feed with late and repeated messages."""

from __future__ import annotations

import datetime

from flightlab import spec
from flightlab.streaming import flights as ST
from flightlab.streaming.airport_delays import HourlyDelays


def test_hourly_delays_survive_restarts_and_replays(spark, scratch):
    flight = dict.fromkeys(spec.RAW_FLIGHT_COLUMNS) | {
        "Year": "2024", "Month": "1", "DayofMonth": "1", "CRSDepTime": "930", "Origin": "AAA", "DepDelay": "10", "Cancelled": "0"}
    deliveries = [
        [(1, {}), (1, {}), (2, {"DepDelay": "20"}), (3, {"CRSDepTime": "2400"}), (4, {"Cancelled": "1"})],
        [(5, {"DayofMonth": "2", "DepDelay": "NA"}), (1, {})],
        [(6, {"DepDelay": "-9"}), (5, {"DayofMonth": "2", "DepDelay": "NA"}), (7, {"Origin": None}), (8, {"DayofMonth": "32"})],
        [(9, {"Cancelled": None})],
    ]
    at = datetime.datetime(2024, 1, 1)
    for rows in deliveries:
        spark.createDataFrame([(i, at, *(flight | c).values()) for i, c in rows], ST.DEPARTURE_FILE_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/landing")
        HourlyDelays(spark, f"{scratch}/delays").run_available(
            ST.landed_files(spark, f"{scratch}/landing", ST.DEPARTURE_FILE_SCHEMA), f"{scratch}/checkpoint")
    table = HourlyDelays(spark, f"{scratch}/delays")
    day = datetime.date(2024, 1, 1)
    want = [("AAA", day, 9, 3, 3, 7.0), ("AAA", day + datetime.timedelta(1), 9, 1, 0, None)]
    assert sorted(map(tuple, table.read().collect())) == want
    # A micro-batch that failed after writing is run again under the same number.
    again = spark.createDataFrame([(i, at, *(flight | c).values()) for i, c in deliveries[2]], ST.DEPARTURE_FILE_SCHEMA)
    table.take(again, 2)
    assert sorted(map(tuple, table.read().collect())) == want
