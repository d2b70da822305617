"""Arrival-delay percentiles per destination from small stored summaries that can be added up.

A summary is a KLL sketch: it keeps a bounded selection of the delays, from which any percentile can be read
within a known error of rank. Summaries of different deliveries merge into one, so a new delivery is added without
reading earlier flights again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlab import spec
from flightlab.functions.text import lenient_number
from flightlab.operators import clean as C
from flightlab.operators.profiling import utc_month
from flightlab.operators.rotation import flight_date
from flightlab.plans.common import raw_flights
from flightlab.sources.workspace import delete_folder, new_run_folder

# Delays that a sketch keeps per level. With 1000, ranks are off by less than half a percent in 99 of 100 cases.
SKETCH_SIZE = 1_000
PERCENTILES = {"p50": 0.50, "p90": 0.90, "p95": 0.95}

_SUMMARY = "Dest string, month string, flights bigint, sketch binary"
_LOG = "version int, folder string, batch_file string"


def summarise_delays(raw: DataFrame) -> DataFrame:
    """One summary per destination and flight month of raw records; cancelled flights and unknown delays don't count."""
    flights = C.clean_flights(raw, keep=["Year"]).select(
        "Dest", F.date_format(flight_date(day=None), "yyyy-MM").alias("month"), lenient_number(spec.LABEL).alias("delay"))
    return flights.where("Dest IS NOT NULL AND month IS NOT NULL AND delay IS NOT NULL").groupBy("Dest", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch"))


class DelaySummaries:
    """The summaries stored in `folder`; an empty store is started if there is none. One writer at a time.

    Each addition writes a new copy of the summaries, then one log file that makes it the current one. An
    interrupted addition changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._written: list[str] = []  # copies that this object has written and not yet replaced
        spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{folder}/log")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.folder}/log")

    def read(self) -> DataFrame:
        """Dest, month, flights and sketch: one row per destination and flight month."""
        current = self._log().where("folder IS NOT NULL").agg(F.max_by("folder", "version")).first()[0]
        return self.spark.read.schema(_SUMMARY).parquet(current) if current else self.spark.createDataFrame([], _SUMMARY)

    def add(self, raw: DataFrame) -> None:
        """Add the delivery files of `raw` that the store doesn't know yet. Rows that name no file always count."""
        known = self._log().where("batch_file IS NOT NULL").select("batch_file")
        new = raw.join(known, "batch_file", "left_anti")
        target = f"{self.folder}/summaries-{uuid.uuid4().hex[:12]}"
        self.read().unionByName(summarise_delays(new)).groupBy("Dest", "month").agg(
            F.sum("flights").alias("flights"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
        ).write.parquet(target)
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        files = new.where("batch_file IS NOT NULL").select(
            F.lit(version).alias("version"), F.lit(None).cast("string").alias("folder"), "batch_file").distinct()
        files.unionByName(self.spark.createDataFrame([(version, target, None)], _LOG)).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/log")
        for replaced in self._written:
            delete_folder(self.spark, replaced)
        self._written = [target]

    def percentiles(self) -> DataFrame:
        """Percentiles of the delays up to each month, per destination, with the number of flights behind them."""
        upto = Window.partitionBy("Dest").orderBy("month")
        merged = self.read().select("Dest", "month", F.sum("flights").over(upto).alias("flights"),
                                    F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(upto).alias("sketch"))
        return merged.select("Dest", "month", "flights", *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])


def delay_percentiles_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Delay percentiles per destination and month, kept up to date delivery month by delivery month."""
    raw = raw_flights(spark, tables).withColumn("_landed", utc_month("arrived_at"))
    summaries = DelaySummaries(spark, new_run_folder(spark, "delay-summaries"))
    for month in sorted(r[0] for r in raw.select("_landed").distinct().collect()):
        summaries.add(raw.where(F.col("_landed") == F.lit(month)).drop("_landed"))
    return summaries.percentiles()
