"""Cleaning of raw flight records: leakage columns, missing spellings, cancellations.

Each step is one projection or filter, so Catalyst merges them into a single stage and
the cancellation filter runs right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions import sql as S
from flightlab.functions.text import lenient_number, null_if_missing


def drop_leakage_columns(
    df: DataFrame,
    dropped: Sequence[str] = spec.DROPPED_COLUMNS,
    ordered: Sequence[str] = spec.REQUIRED_COLUMNS,
) -> DataFrame:
    """Remove leakage and constant columns (absent names are ignored).

    The remaining flight columns come in the order of `ordered`; any other column of
    `df` (metadata, record ids) is kept in front, unchanged.
    """
    rest = [c for c in df.columns if c not in dropped and c not in ordered]
    return df.select(*rest, *ordered)


def normalize_nulls(df: DataFrame, columns: Sequence[str] = spec.REQUIRED_COLUMNS) -> DataFrame:
    """Turn values exactly 'NA' or '' into null in `columns`; everything else is unchanged."""
    targets = set(columns)
    return df.select(*[null_if_missing(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def filter_not_cancelled(df: DataFrame, flag: str = spec.CANCELLED) -> DataFrame:
    """Keep rows whose flag is a number equal to 0, then drop the flag.

    A null, non-numeric or non-zero flag ('1', '0.5', '?') removes the row.
    """
    return df.where(lenient_number(flag) == 0).drop(flag)


def clean_flights(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned flight table: 16 text columns in fixed order, cancelled flights removed.

    `keep` names extra columns of `raw` (metadata, record ids) carried in front.
    """
    df = raw.select(*keep, *spec.REQUIRED_COLUMNS)
    df = filter_not_cancelled(normalize_nulls(df))
    return df.select(*keep, *spec.CLEAN_COLUMNS)


def cast_all_numeric(
    clean: DataFrame, columns: Sequence[str] = spec.NUMERIC_TEXT_COLUMNS
) -> DataFrame:
    """Parse numeric text columns leniently as doubles; unparsable text becomes null."""
    return clean.select(*[lenient_number(c).alias(c) for c in columns])


# --- DuckDB reference queries -------------------------------------------------------

_NORMALIZED = ", ".join(
    f"{S.null_if_missing(c)} AS {S.q(c)}" for c in spec.REQUIRED_COLUMNS
)

NORMALIZED_FLIGHTS_SQL = (
    f"SELECT batch_file, arrived_at, {_NORMALIZED} FROM flight_records"
)

CLEAN_FLIGHTS_WITH_METADATA_SQL = (
    f"SELECT batch_file, arrived_at, {S.columns(spec.CLEAN_COLUMNS)} "
    f"FROM ({NORMALIZED_FLIGHTS_SQL}) n WHERE {S.lenient_number('Cancelled')} = 0"
)

CLEAN_FLIGHTS_SQL = (
    f"SELECT {S.columns(spec.CLEAN_COLUMNS)} FROM ({CLEAN_FLIGHTS_WITH_METADATA_SQL}) c"
)

CLEAN_FLIGHTS_WITH_YEAR_SQL = (
    f"SELECT Year, {S.columns(spec.CLEAN_COLUMNS)} FROM (SELECT Year, {_NORMALIZED} FROM flight_records) n "
    f"WHERE {S.lenient_number('Cancelled')} = 0"
)

DROP_LEAKAGE_COLUMNS_SQL = (
    f"SELECT batch_file, arrived_at, {S.columns(spec.REQUIRED_COLUMNS)} FROM flight_records"
)

FILTER_NOT_CANCELLED_SQL = CLEAN_FLIGHTS_WITH_METADATA_SQL

CAST_ALL_NUMERIC_SQL = (
    "SELECT "
    + ", ".join(f"{S.lenient_number(S.q(c))} AS {S.q(c)}" for c in spec.NUMERIC_TEXT_COLUMNS)
    + f" FROM ({CLEAN_FLIGHTS_SQL}) c"
)

RAW_FLIGHT_SCAN_SQL = (
    f"SELECT batch_file, arrived_at, {S.columns(spec.RAW_FLIGHT_COLUMNS)} FROM flight_records"
)
