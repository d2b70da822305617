"""Data-quality reports over the flight tables and the departure feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions import sql as S
from flightlab.operators import clean as C
from flightlab.operators import features as FT
from flightlab.operators import profiling as PR
from flightlab.operators.metrics import regression_metrics
from flightlab.plans.common import cleaned, raw_flights, saved_table, table_path
from flightlab.sources.raw import select_raw_columns


def cancellation_profile(spark: SparkSession, tables: str) -> DataFrame:
    return PR.cancellation_profile(raw_flights(spark, tables))


def column_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    return PR.column_cardinality(raw_flights(spark, tables))


def approx_column_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    return PR.approx_column_cardinality(raw_flights(spark, tables))


def missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    return PR.missing_value_profile(raw_flights(spark, tables))


def invalid_value_report(spark: SparkSession, tables: str) -> DataFrame:
    return PR.invalid_value_report(cleaned(spark, tables))


def unseen_codes(spark: SparkSession, tables: str) -> DataFrame:
    departures = spark.read.parquet(table_path(tables, "departures"))
    return PR.unseen_codes(departures, saved_table(spark, tables, "airport_ids"),
                           saved_table(spark, tables, "carrier_ids"))


def feature_shift_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far each numeric take-off feature of the departure feed has moved from the history."""
    history = FT.numeric_features(cleaned(spark, tables))
    departures = select_raw_columns(spark.read.parquet(table_path(tables, "departures")), metadata=["msg_id"])
    feed = FT.numeric_features(C.clean_flights(departures, keep=["msg_id"]), keep=["msg_id"])
    return PR.distribution_shift(history, feed.dropDuplicates(["msg_id"]), spec.NUMERIC_FEATURES)


def dictionary_growth_report(spark: SparkSession, tables: str) -> DataFrame:
    """Codes first seen per delivery month, and those the saved dictionaries lack.

    Tells when the saved dictionaries (and the models trained with them) fall behind the
    flights that keep landing: a month with new unsaved codes means a refresh is due.
    """
    from flightlab.sources.workspace import shared_root
    shared_root(spark)  # the distinct triples are checkpointed there
    clean = C.clean_flights(raw_flights(spark, tables), keep=["arrived_at"])
    saved = {"airport": saved_table(spark, tables, "airport_ids"),
             "carrier": saved_table(spark, tables, "carrier_ids")}
    groups = {"airport": spec.AIRPORT_COLUMNS, "carrier": (spec.CARRIER_COLUMN,)}
    return PR.code_growth(clean, saved, groups)


def departure_delay_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics of the forecast 'arrival delay equals departure delay'."""
    nums = C.cast_all_numeric(cleaned(spark, tables)).where(
        F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
    return regression_metrics(nums, label="ArrDelay", prediction="DepDelay", swapped=True)


# --- DuckDB reference queries -------------------------------------------------------

_FLAG = S.lenient_number(S.null_if_missing("Cancelled"))

CANCELLATION_PROFILE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_FLAG} = 1) AS BIGINT) AS cancelled, "
    f"CAST(count(*) FILTER (WHERE {_FLAG} = 0) AS BIGINT) AS kept, "
    f"CAST(count(*) - count(*) FILTER (WHERE {_FLAG} = 1) - count(*) FILTER (WHERE {_FLAG} = 0) AS BIGINT) AS other, "
    f"count(*) FILTER (WHERE {_FLAG} = 1) / count(*) AS cancelled_share FROM flight_records"
)

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT {S.null_if_missing(c)}) AS BIGINT) AS distinct_values, "
    f"CAST(count(*) FILTER (WHERE ({S.null_if_missing(c)}) IS NULL) AS BIGINT) AS null_values FROM flight_records"
    for c in spec.RAW_FLIGHT_COLUMNS
)

MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {S.q(c)} = 'NA') AS BIGINT) AS na, "
    f"CAST(count(*) FILTER (WHERE {S.q(c)} = '') AS BIGINT) AS empty, "
    f"CAST(count(*) FILTER (WHERE {S.q(c)} IS NULL) AS BIGINT) AS nulls FROM flight_records"
    for c in spec.RAW_FLIGHT_COLUMNS
)


def _valid_sql(c: str) -> str:
    if c in PR.INVALID_CLOCK_COLUMNS:
        return f"regexp_full_match({S.q(c)}, {S.CLOCK_RE})"
    return f"regexp_full_match({S.q(c)}, {S.NUMBER_RE})"


INVALID_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {S.q(c)} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) FILTER (WHERE {S.q(c)} IS NOT NULL AND NOT {_valid_sql(c)}) AS BIGINT) AS invalid "
    f"FROM ({C.CLEAN_FLIGHTS_SQL}) c"
    for c in PR.INVALID_CLOCK_COLUMNS + PR.INVALID_NUMBER_COLUMNS
)

UNSEEN_CODES_SQL = (
    "WITH d AS (SELECT msg_id, "
    f"{S.null_if_missing('Origin')} AS o, {S.null_if_missing('Dest')} AS t, "
    f"{S.null_if_missing('UniqueCarrier')} AS u FROM departures), "
    "c AS (SELECT msg_id, 'airport' AS kind, o AS code FROM d WHERE o IS NOT NULL "
    "UNION ALL SELECT msg_id, 'airport', t FROM d WHERE t IS NOT NULL AND (o IS NULL OR t <> o) "
    "UNION ALL SELECT msg_id, 'carrier', u FROM d WHERE u IS NOT NULL) "
    "SELECT kind, code, CAST(count(*) AS BIGINT) AS messages, "
    "CAST(count(DISTINCT msg_id) AS BIGINT) AS distinct_messages FROM c "
    "WHERE NOT ((kind = 'airport' AND code IN (SELECT Origin FROM airport_ids)) "
    "OR (kind = 'carrier' AND code IN (SELECT UniqueCarrier FROM carrier_ids))) GROUP BY kind, code"
)

DEPARTURE_DELAY_BASELINE_METRICS_SQL = (
    f"WITH n AS (SELECT ArrDelay AS y, DepDelay AS p FROM ({C.CAST_ALL_NUMERIC_SQL}) x "
    "WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL) "
    "SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2, "
    "var_pop(p) + (avg(p) - avg(y)) * (avg(p) - avg(y)) AS explained_variance, "
    "CASE WHEN var_pop(p) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(p) END AS r2_swapped, "
    "var_pop(y) + (avg(y) - avg(p)) * (avg(y) - avg(p)) AS explained_variance_swapped FROM n"
)

_MONTH = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(arrived_at) / 86400) AS INTEGER)) AS DATE)"

DICTIONARY_GROWTH_REPORT_SQL = f"""
WITH c AS (
  SELECT {_MONTH} AS delivery_month, Origin, Dest, UniqueCarrier
  FROM ({C.CLEAN_FLIGHTS_WITH_METADATA_SQL}) x),
seen AS (
  SELECT 'airport' AS dictionary, Origin AS code, delivery_month FROM c WHERE Origin IS NOT NULL
  UNION SELECT 'airport', Dest, delivery_month FROM c WHERE Dest IS NOT NULL
  UNION SELECT 'carrier', UniqueCarrier, delivery_month FROM c WHERE UniqueCarrier IS NOT NULL),
saved AS (
  SELECT DISTINCT 'airport' AS dictionary, Origin AS code FROM airport_ids
  UNION SELECT DISTINCT 'carrier', UniqueCarrier FROM carrier_ids),
flagged AS (
  SELECT s.dictionary, s.code, s.delivery_month, v.code IS NOT NULL AS is_saved
  FROM seen s LEFT JOIN saved v ON s.dictionary = v.dictionary AND s.code = v.code),
monthly AS (
  SELECT dictionary, delivery_month, count(*) AS codes_seen,
         count(*) FILTER (WHERE NOT is_saved) AS unsaved_codes_seen
  FROM flagged GROUP BY dictionary, delivery_month),
firsts AS (
  SELECT dictionary, code, bool_or(is_saved) AS is_saved, min(delivery_month) AS delivery_month
  FROM flagged GROUP BY dictionary, code),
fresh AS (
  SELECT dictionary, delivery_month, count(*) AS new_codes,
         count(*) FILTER (WHERE NOT is_saved) AS new_unsaved_codes
  FROM firsts GROUP BY dictionary, delivery_month)
SELECT m.dictionary, m.delivery_month, m.codes_seen,
       CAST(coalesce(f.new_codes, 0) AS BIGINT) AS new_codes,
       CAST(sum(coalesce(f.new_codes, 0)) OVER (PARTITION BY m.dictionary ORDER BY m.delivery_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS known_codes,
       m.unsaved_codes_seen, CAST(coalesce(f.new_unsaved_codes, 0) AS BIGINT) AS new_unsaved_codes
FROM monthly m LEFT JOIN fresh f ON m.dictionary = f.dictionary AND m.delivery_month = f.delivery_month
"""
