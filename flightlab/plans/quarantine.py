"""Checks of flight deliveries before they reach the history.

Rows that break a rule are set aside with the rules they break; all others are accepted. Both kinds are written in
one pass, into one folder per delivery file, which a repeated load replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions import sql as S
from flightlab.functions.text import clock_hour, clock_minute, is_number, lenient_number
from flightlab.operators import clean as C
from flightlab.operators.rotation import FLIGHT_DATE_SQL, flight_date
from flightlab.plans.common import raw_flights
from flightlab.sources.workspace import new_run_folder

CLOCKS = ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime")
NUMBERS = ("CRSElapsedTime", "DepDelay", "ArrDelay", "Distance", "TaxiOut")
AIRPORT_CODE, CARRIER_CODE = r"^[A-Z]{3}\z", r"^[A-Z0-9]{2}\z"


def _any(conditions: list[Column]) -> Column:
    """Whether a condition holds; an unknown one counts as not holding."""
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _not(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def broken_rules() -> dict[str, Column]:
    """Rule name -> whether a record (missing values null) breaks it."""
    date = flight_date()
    bad_clocks = [F.col(c).isNotNull() & _not(((clock_hour(c) < 24) & (clock_minute(c) < 60))
                                              | ((clock_hour(c) == 24) & (clock_minute(c) == 0))) for c in CLOCKS]
    return {
        "date": _not(F.weekday(date) + 1 == lenient_number("DayOfWeek")),
        "clock": _any(bad_clocks),
        "number": _any([~is_number(c) for c in NUMBERS]),
        "code": _any([_not(F.col(c).rlike(AIRPORT_CODE)) for c in spec.AIRPORT_COLUMNS]
                     + [_not(F.col(spec.CARRIER_COLUMN).rlike(CARRIER_CODE))]),
        "flag": _not(lenient_number(spec.CANCELLED).isin(0.0, 1.0)),
    }


_ROWS = (", ".join(f"{c} string" for c in spec.RAW_FLIGHT_COLUMNS)
         + ", arrived_at timestamp, broken_rules array<string>, accepted boolean, batch_file string")


class CheckedDeliveries:
    """The checked deliveries in `folder`: accepted rows, quarantined rows and a report per file.

    One process may load at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        counts = ("rows", "accepted", "quarantined", *[f"{rule}_rows" for rule in broken_rules()])
        self._report = f"batch_file string, {', '.join(f'{c} bigint' for c in counts)}"
        for part, schema in (("rows", _ROWS), ("report", self._report)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{part}")

    def load(self, raw: DataFrame) -> None:
        """Check the files of `raw` that were not loaded before, and store their rows as they came.

        A file counts as loaded once its report is written. If a load was interrupted before that, the next one
        replaces what it had stored.
        """
        new = raw.join(self.report().select("batch_file"), "batch_file", "left_anti").select(
            *spec.FLIGHT_METADATA, *spec.RAW_FLIGHT_COLUMNS)
        checked = C.normalize_nulls(new.withColumn("_record", F.struct(*spec.RAW_FLIGHT_COLUMNS)), spec.RAW_FLIGHT_COLUMNS)
        rules = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in broken_rules().items()]))
        (checked.select(*spec.FLIGHT_METADATA, "_record.*", rules.alias("broken_rules"))
         .withColumn("accepted", F.size("broken_rules") == 0).hint("rebalance", "accepted", "batch_file")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("accepted", "batch_file").parquet(f"{self.folder}/rows"))
        files = new.select("batch_file").distinct()
        (self._rows().join(files, "batch_file", "left_semi").groupBy("batch_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("quarantined"),
            *[F.count_if(F.array_contains("broken_rules", rule)).alias(f"{rule}_rows") for rule in broken_rules()])
         .write.mode("append").parquet(f"{self.folder}/report"))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_ROWS).parquet(f"{self.folder}/rows")

    def accepted(self) -> DataFrame:
        return self._rows().where("accepted").drop("accepted", "broken_rules")

    def quarantined(self) -> DataFrame:
        """Set-aside rows, unchanged, with the `broken_rules` of each."""
        return self._rows().where("NOT accepted").drop("accepted")

    def report(self) -> DataFrame:
        """Per file: its rows, how many were accepted and quarantined, and how many broke each rule."""
        return self.spark.read.schema(self._report).parquet(f"{self.folder}/report")


def delivery_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Check all deliveries, keep usable and unusable rows apart, and report what each file brought."""
    deliveries = CheckedDeliveries(spark, new_run_folder(spark, "checked-deliveries"))
    deliveries.load(raw_flights(spark, tables))
    return deliveries.report()


# --- DuckDB reference query ---------------------------------------------------------

def _clock_sql(c: str) -> str:
    hour, minute = S.clock_hour(c), S.clock_minute(c)
    return f"{c} IS NOT NULL AND NOT coalesce(({hour}) < 24 AND ({minute}) < 60 OR ({hour}) = 24 AND ({minute}) = 0, false)"


_RULES_SQL = {
    "date": f"NOT coalesce(isodow({FLIGHT_DATE_SQL}) = {S.lenient_number('DayOfWeek')}, false)",
    "clock": " OR ".join(f"({_clock_sql(c)})" for c in CLOCKS),
    "number": " OR ".join(f"{c} IS NOT NULL AND ({S.lenient_number(c)}) IS NULL" for c in NUMBERS),
    "code": ("NOT coalesce(regexp_full_match(Origin, '[A-Z]{3}') AND regexp_full_match(Dest, '[A-Z]{3}') "
             "AND regexp_full_match(UniqueCarrier, '[A-Z0-9]{2}'), false)"),
    "flag": f"NOT coalesce(({S.lenient_number('Cancelled')}) IN (0, 1), false)",
}
_BROKEN_SQL = " OR ".join(f"{r}_broken" for r in _RULES_SQL)

DELIVERY_REPORT_SQL = (
    f"SELECT batch_file, count(*) AS rows, count(*) FILTER (NOT ({_BROKEN_SQL})) AS accepted, "
    f"count(*) FILTER ({_BROKEN_SQL}) AS quarantined, "
    + ", ".join(f"count(*) FILTER ({r}_broken) AS {r}_rows" for r in _RULES_SQL)
    + " FROM (SELECT batch_file, " + ", ".join(f"({q}) AS {r}_broken" for r, q in _RULES_SQL.items())
    + " FROM (SELECT batch_file, " + ", ".join(f"{S.null_if_missing(c)} AS {S.q(c)}" for c in spec.RAW_FLIGHT_COLUMNS)
    + " FROM flight_records) n) b GROUP BY batch_file"
)
