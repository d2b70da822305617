"""Derived features and the numeric feature table.

Clock columns are split into hour and minute, the compound delay is summed, codes are
encoded through dictionaries, and every feature is a double, with the label last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions import sql as S
from flightlab.functions.text import clock_hour, clock_minute, lenient_number
from flightlab.operators import clean as C
from flightlab.operators.encode import encode


def hhmm_split(clean: DataFrame, clocks: dict = spec.CLOCK_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Each HHMM clock column with its hour and minute (null unless 1-4 digits)."""
    out = [F.col(k) for k in keep] + [F.col(c) for c in clocks]
    for c, (hour, minute) in clocks.items():
        out += [clock_hour(c).alias(hour), clock_minute(c).alias(minute)]
    return clean.select(*out)


def compound_delay_expr(parts: Sequence[str] = spec.COMPOUND_DELAY_PARTS):
    """Sum of the parsed parts; null when any part is null."""
    total = None
    for p in parts:
        v = lenient_number(p)
        total = v if total is None else total + v
    return total


def compound_delay(clean: DataFrame) -> DataFrame:
    """The three parsed parts and their sum, CompoundDelay."""
    return clean.select(
        *[lenient_number(p).alias(p) for p in spec.COMPOUND_DELAY_PARTS],
        compound_delay_expr().alias(spec.COMPOUND_DELAY),
    )


def numeric_features(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ten numeric features and the label, as doubles, from cleaned flights.

    The same values as in `feature_table`, without the dictionary lookups, which these
    columns do not need (label correlations are computed from them).
    """
    cols = {c: lenient_number(c) for c in ("DepDelay", "Distance", "TaxiOut", spec.LABEL)}
    for c, (hour, minute) in spec.CLOCK_COLUMNS.items():
        cols[hour], cols[minute] = clock_hour(c), clock_minute(c)
    cols[spec.COMPOUND_DELAY] = compound_delay_expr()
    return clean.select(*keep, *[cols[c].cast("double").alias(c)
                                 for c in (*spec.NUMERIC_FEATURES, spec.LABEL)])


def feature_table(
    clean: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    keep: Sequence[str] = (),
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """The 18-column double feature table, label last, from cleaned flights.

    `airports` and `carriers` are dictionaries (code, id); an unknown or null code gives
    a null id. `keep` columns of `clean` are carried in front.
    """
    kw = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    enc = encode(clean, airports, spec.AIRPORT_COLUMNS, **kw)
    enc = encode(enc, carriers, (spec.CARRIER_COLUMN,), **kw)
    values = _parsed_values()
    return enc.select(
        *keep, *[values.get(c, F.col(c)).cast("double").alias(c) for c in spec.FEATURE_TABLE_COLUMNS]
    )


def _parsed_values() -> dict:
    """The columns of the feature table that need no dictionary."""
    values = {c: lenient_number(c) for c in ("Month", "DayofMonth", "DayOfWeek", "FlightNum", "DepDelay", "Distance",
                                             "TaxiOut", spec.LABEL)}
    values[spec.COMPOUND_DELAY] = compound_delay_expr()
    for c, (hour, minute) in spec.CLOCK_COLUMNS.items():
        values[hour], values[minute] = clock_hour(c), clock_minute(c)
    return values


def parsed_features(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned flights with their numbers parsed and their codes still as text, for several dictionaries."""
    return clean.select(*keep, *spec.AIRPORT_COLUMNS, spec.CARRIER_COLUMN,
                        *[v.cast("double").alias(c) for c, v in _parsed_values().items()])


def encoded_features(parsed: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """The feature table from `parsed_features`: the same rows as `feature_table` gives."""
    enc = encode(encode(parsed, airports, spec.AIRPORT_COLUMNS), carriers, (spec.CARRIER_COLUMN,))
    return enc.select(*[F.col(c).cast("double").alias(c) for c in spec.FEATURE_TABLE_COLUMNS])


# --- DuckDB reference queries -------------------------------------------------------

HHMM_SPLIT_SQL = (
    "SELECT DepTime, CRSDepTime, CRSArrTime, "
    + ", ".join(
        f"{S.clock_hour(c)} AS {h}, {S.clock_minute(c)} AS {m}"
        for c, (h, m) in spec.CLOCK_COLUMNS.items()
    )
    + f" FROM ({C.CLEAN_FLIGHTS_SQL}) c"
)

COMPOUND_DELAY_SQL = (
    "SELECT "
    + ", ".join(f"{S.lenient_number(p)} AS {p}" for p in spec.COMPOUND_DELAY_PARTS)
    + ", "
    + " + ".join(S.lenient_number(p) for p in spec.COMPOUND_DELAY_PARTS)
    + f" AS CompoundDelay FROM ({C.CLEAN_FLIGHTS_SQL}) c"
)


def _feature_select(airport_ids: str, carrier_ids: str, source: str, keep: str = "") -> str:
    """DuckDB text of the feature table over `source`, encoded with the given dictionaries."""
    num = {c: S.lenient_number(f"c.{c}") for c in spec.NUMERIC_TEXT_COLUMNS}
    values = {
        "Month": num["Month"], "DayofMonth": num["DayofMonth"], "DayOfWeek": num["DayOfWeek"],
        "FlightNum": num["FlightNum"], "DepDelay": num["DepDelay"], "Distance": num["Distance"],
        "TaxiOut": num["TaxiOut"], "Origin_t": "ao.id", "Dest_t": "ad.id",
        "UniqueCarrier_t": "uc.id",
        "CompoundDelay": f"{num['CRSElapsedTime']} + {num['TaxiOut']} + {num['DepDelay']}",
        "ArrDelay": num["ArrDelay"],
    }
    for c, (h, m) in spec.CLOCK_COLUMNS.items():
        values[h] = S.clock_hour(f"c.{c}")
        values[m] = S.clock_minute(f"c.{c}")
    cols = ", ".join(f"CAST({values[c]} AS DOUBLE) AS {c}" for c in spec.FEATURE_TABLE_COLUMNS)
    return (
        f"SELECT {keep}{cols} FROM ({source}) c "
        f"LEFT JOIN ({airport_ids}) ao ON c.Origin = ao.code "
        f"LEFT JOIN ({airport_ids}) ad ON c.Dest = ad.code "
        f"LEFT JOIN ({carrier_ids}) uc ON c.UniqueCarrier = uc.code"
    )


# Dictionaries learned from the cleaned flights: dense ids in code order.
AIRPORT_DICTIONARY_SQL = (
    "SELECT code AS Origin, CAST(row_number() OVER (ORDER BY code) - 1 AS INTEGER) AS id FROM ("
    f"SELECT Origin AS code FROM ({C.CLEAN_FLIGHTS_SQL}) a WHERE Origin IS NOT NULL UNION "
    f"SELECT Dest FROM ({C.CLEAN_FLIGHTS_SQL}) b WHERE Dest IS NOT NULL) u"
)

CARRIER_DICTIONARY_SQL = (
    "SELECT code AS UniqueCarrier, CAST(row_number() OVER (ORDER BY code) - 1 AS INTEGER) AS id "
    f"FROM (SELECT DISTINCT UniqueCarrier AS code FROM ({C.CLEAN_FLIGHTS_SQL}) a "
    "WHERE UniqueCarrier IS NOT NULL) u"
)

_AIRPORT_IDS_LEARNED = f"SELECT Origin AS code, id FROM ({AIRPORT_DICTIONARY_SQL}) d"
_CARRIER_IDS_LEARNED = f"SELECT UniqueCarrier AS code, id FROM ({CARRIER_DICTIONARY_SQL}) d"


def learned_feature_select(source: str, keep: str = "") -> str:
    """DuckDB text of the feature table over `source`, with dictionaries learned from all flights."""
    return _feature_select(_AIRPORT_IDS_LEARNED, _CARRIER_IDS_LEARNED, source, keep)


FEATURE_TABLE_SQL = learned_feature_select(C.CLEAN_FLIGHTS_SQL)

STABLE_FEATURE_TABLE_SQL = _feature_select(
    "SELECT Origin AS code, id FROM airport_ids",
    "SELECT UniqueCarrier AS code, id FROM carrier_ids",
    C.CLEAN_FLIGHTS_SQL,
)

ENCODE_AIRPORTS_SQL = (
    f"SELECT c.Origin, c.Dest, ao.id AS Origin_t, ad.id AS Dest_t FROM ({C.CLEAN_FLIGHTS_SQL}) c "
    f"LEFT JOIN ({_AIRPORT_IDS_LEARNED}) ao ON c.Origin = ao.code "
    f"LEFT JOIN ({_AIRPORT_IDS_LEARNED}) ad ON c.Dest = ad.code"
)

ENCODE_CARRIERS_SQL = (
    f"SELECT c.UniqueCarrier, uc.id AS UniqueCarrier_t FROM ({C.CLEAN_FLIGHTS_SQL}) c "
    f"LEFT JOIN ({_CARRIER_IDS_LEARNED}) uc ON c.UniqueCarrier = uc.code"
)

ENCODE_WITH_SAVED_DICTIONARIES_SQL = (
    "SELECT c.Origin, c.Dest, c.UniqueCarrier, ao.id AS Origin_t, ad.id AS Dest_t, "
    f"uc.id AS UniqueCarrier_t FROM ({C.CLEAN_FLIGHTS_SQL}) c "
    "LEFT JOIN airport_ids ao ON c.Origin = ao.Origin "
    "LEFT JOIN airport_ids ad ON c.Dest = ad.Origin "
    "LEFT JOIN carrier_ids uc ON c.UniqueCarrier = uc.UniqueCarrier"
)

DISTINCT_AIRPORTS_SQL = (
    "SELECT code, bool_or(o) AS as_origin, bool_or(d) AS as_dest FROM ("
    f"SELECT Origin AS code, true AS o, false AS d FROM ({C.CLEAN_FLIGHTS_SQL}) a UNION ALL "
    f"SELECT Dest, false, true FROM ({C.CLEAN_FLIGHTS_SQL}) b) u WHERE code IS NOT NULL GROUP BY code"
)

DISTINCT_CARRIERS_SQL = (
    f"SELECT UniqueCarrier AS code, CAST(count(*) AS BIGINT) AS flights FROM ({C.CLEAN_FLIGHTS_SQL}) c "
    "WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"
)
