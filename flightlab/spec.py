"""Column names and roles of the flight tables.

Every operator takes column names as arguments; the defaults come from here, so
the flight layout is stated once.
"""

from __future__ import annotations

# The 29 named columns of a raw on-time record, in the order they are output by the raw scan.
RAW_FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns a raw file must have, in the order of the cleaned table (label last).
REQUIRED_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "CRSElapsedTime", "DepDelay", "Origin",
    "Dest", "Distance", "TaxiOut", "Cancelled", "ArrDelay",
)

# Known only after arrival (leakage) or constant; removed before anything is learned.
DROPPED_COLUMNS = (
    "Year", "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "CancellationCode",
)

CANCELLED = "Cancelled"
LABEL = "ArrDelay"

# The cleaned flight table: the required columns without the cancellation flag.
CLEAN_COLUMNS = tuple(c for c in REQUIRED_COLUMNS if c != CANCELLED)

# Text columns of the cleaned table that hold plain numbers.
NUMERIC_TEXT_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "CRSElapsedTime", "DepDelay",
    "Distance", "TaxiOut", "ArrDelay",
)

# HHMM clock columns and the hour and minute columns derived from each.
CLOCK_COLUMNS = {
    "DepTime": ("DepHour", "DepMin"),
    "CRSDepTime": ("CRSDepHour", "CRSDepMin"),
    "CRSArrTime": ("CRSArrHour", "CRSArrMin"),
}

# Airport codes share one dictionary; carriers have their own.
AIRPORT_COLUMNS = ("Origin", "Dest")
CARRIER_COLUMN = "UniqueCarrier"
ENCODED_SUFFIX = "_t"

COMPOUND_DELAY = "CompoundDelay"
COMPOUND_DELAY_PARTS = ("CRSElapsedTime", "TaxiOut", "DepDelay")

# The 18-column numeric feature table, label last.
FEATURE_TABLE_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "DepDelay", "Distance", "TaxiOut",
    "Origin_t", "Dest_t", "UniqueCarrier_t", "DepHour", "DepMin", "CRSDepHour",
    "CRSDepMin", "CRSArrHour", "CRSArrMin", "CompoundDelay", "ArrDelay",
)

# Categorical features: never pruned, imputed with the mode.
CATEGORICAL_FEATURES = (
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "Origin_t", "Dest_t", "UniqueCarrier_t",
)

# Numeric features: pruned by correlation with the label, imputed with the mean.
NUMERIC_FEATURES = (
    "DepDelay", "Distance", "TaxiOut", "DepHour", "DepMin", "CRSDepHour", "CRSDepMin",
    "CRSArrHour", "CRSArrMin", "CompoundDelay",
)

# A numeric feature is kept when abs(r) with the label is at least this.
MIN_ABS_CORRELATION = 0.10

# Delivery metadata of flight_records and of the departure feed.
FLIGHT_METADATA = ("batch_file", "arrived_at")
DEPARTURE_METADATA = ("msg_id", "received_at")

TRAIN_SHARE = 0.70
SPLIT_SEED = 42
FOLD_SEED = 7
MODEL_SEED = 42


def feature_role(column: str) -> str:
    """'categorical' or 'numeric', as used for imputation."""
    return "categorical" if column in CATEGORICAL_FEATURES else "numeric"
