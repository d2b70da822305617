"""Hourly departure delays per airport, kept up to date from the live departure feed.

A message may be sent again, or arrive late, at any age, so no watermark could let streaming state expire. The tables on
disk take its place: message ids are stored by flight date, and a micro-batch reads only those of the dates that it
touches. Memory therefore doesn't grow with the feed. Every micro-batch writes under its own number and reads only
lower ones, so one that is run again after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlab import spec
from flightlab.functions import sql as S
from flightlab.functions.text import clock_hour, lenient_number
from flightlab.operators import clean as C
from flightlab.operators.rotation import FLIGHT_DATE_SQL, flight_date

_MESSAGES = "msg_id bigint, Origin string, hour int, delay double, batch bigint, flight_date date"
_HOURS = ("Origin string, hour int, flights bigint, delay_values bigint, delay_sum double, batch bigint, flight_date date")
_GROUP = ("Origin", "flight_date", "hour")


def departures_by_hour(messages: DataFrame) -> DataFrame:
    """msg_id, Origin, flight_date, hour and delay of messages about flights that count.

    Left out are cancelled flights and those without an origin, a valid date or a scheduled hour from 0 to 23.
    """
    flown = C.filter_not_cancelled(C.normalize_nulls(messages))
    return flown.select("msg_id", "Origin", flight_date().alias("flight_date"), clock_hour("CRSDepTime").alias("hour"),
                        lenient_number("DepDelay").alias("delay")).where(
        "Origin IS NOT NULL AND flight_date IS NOT NULL AND hour BETWEEN 0 AND 23")


class HourlyDelays:
    """The hourly table in `folder`, with the message ids that it has counted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for part, schema in (("messages", _MESSAGES), ("hours", _HOURS)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch", "flight_date").parquet(f"{folder}/{part}")

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")

    def _write(self, rows: DataFrame, part: str, batch: int) -> None:
        (rows.hint("rebalance", "flight_date").write.mode("overwrite").partitionBy("flight_date")
         .parquet(f"{self.folder}/{part}/batch={batch}"))

    def _current(self, hours: DataFrame) -> DataFrame:
        """Each date's rows as its latest micro-batch left them."""
        latest = hours.groupBy("flight_date").agg(F.max("batch").alias("batch"))
        return hours.join(latest, ["flight_date", "batch"], "left_semi")

    def take(self, messages: DataFrame, batch: int) -> None:
        """Count the messages of one micro-batch that were not counted before."""
        found = departures_by_hour(messages).dropDuplicates(["msg_id"]).persist()
        try:
            # The dates of one micro-batch: today's, and those of late messages.
            dates = [r[0] for r in found.select("flight_date").distinct().collect()]
            if not dates:
                return
            touched = F.col("flight_date").isin(dates) & (F.col("batch") < batch)
            known = self._read("messages", _MESSAGES).where(touched).select("flight_date", "msg_id")
            self._write(found.join(known, ["flight_date", "msg_id"], "left_anti"), "messages", batch)
        finally:
            found.unpersist()
        new = self._read("messages", _MESSAGES).where(F.col("batch") == batch).groupBy(*_GROUP).agg(
            F.count(F.lit(1)).alias("flights"), F.count("delay").alias("delay_values"), F.sum("delay").alias("delay_sum"))
        before = self._current(self._read("hours", _HOURS).where(touched)).select(*new.columns)
        self._write(before.unionByName(new).groupBy(*_GROUP).agg(
            *[F.sum(c).alias(c) for c in ("flights", "delay_values", "delay_sum")]), "hours", batch)

    def run_available(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take every message that has landed, then stop. The next call goes on from the checkpoint."""
        query = (messages.writeStream.foreachBatch(self.take).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def read(self) -> DataFrame:
        """Flights, known delays and their mean per airport, date and hour."""
        return self._current(self._read("hours", _HOURS)).select(
            *_GROUP, "flights", "delay_values", F.try_divide("delay_sum", "delay_values").alias("mean_dep_delay"))


# --- DuckDB reference query ---------------------------------------------------------

AIRPORT_DELAYS_SQL = (
    f"SELECT Origin, {FLIGHT_DATE_SQL} AS flight_date, {S.clock_hour('CRSDepTime')} AS hour, count(*) AS flights, "
    f"count({S.lenient_number('DepDelay')}) AS delay_values, avg({S.lenient_number('DepDelay')}) AS mean_dep_delay "
    "FROM (SELECT DISTINCT msg_id, "
    + ", ".join(f"{S.null_if_missing(c)} AS {S.q(c)}" for c in (*spec.REQUIRED_COLUMNS, "Year"))
    + f" FROM departures) d WHERE {S.lenient_number('Cancelled')} = 0 AND Origin IS NOT NULL AND flight_date IS NOT NULL "
    "AND hour BETWEEN 0 AND 23 GROUP BY ALL"
)
