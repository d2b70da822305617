"""Table-level jobs of preparation: scans, cleaning, features, dictionaries, selection.

Each function takes the session and a folder of Parquet tables (flight_records,
airport_ids, carrier_ids) and returns a DataFrame; jobs that must save results write
them to a fresh run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import clean as C
from flightlab.operators import encode as E
from flightlab.operators import features as FT
from flightlab.operators import rotation as RO
from flightlab.operators import selection as SEL
from flightlab.operators.split import SPLIT, split_sizes
from flightlab.plans.common import cleaned, raw_flights, saved_table
from flightlab.plans.preprocess import PreprocessRun, preprocess, written_sets
from flightlab.sources.tables import read_feature_csv, save_table
from flightlab.sources.workspace import new_run_folder


def raw_flight_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records with the delivery metadata and the 29 flight columns as text."""
    return raw_flights(spark, tables)


def drop_leakage_columns(spark: SparkSession, tables: str) -> DataFrame:
    return C.drop_leakage_columns(raw_flights(spark, tables))


def normalize_nulls(spark: SparkSession, tables: str) -> DataFrame:
    return C.normalize_nulls(C.drop_leakage_columns(raw_flights(spark, tables)))


def filter_not_cancelled(spark: SparkSession, tables: str) -> DataFrame:
    return C.filter_not_cancelled(C.normalize_nulls(C.drop_leakage_columns(raw_flights(spark, tables))))


def clean_flights(spark: SparkSession, tables: str) -> DataFrame:
    return cleaned(spark, tables)


def cast_all_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return C.cast_all_numeric(cleaned(spark, tables))


def hhmm_split(spark: SparkSession, tables: str) -> DataFrame:
    return FT.hhmm_split(cleaned(spark, tables))


def compound_delay(spark: SparkSession, tables: str) -> DataFrame:
    return FT.compound_delay(cleaned(spark, tables))


def distinct_airports(spark: SparkSession, tables: str) -> DataFrame:
    return E.airport_roles(cleaned(spark, tables))


def distinct_carriers(spark: SparkSession, tables: str) -> DataFrame:
    return E.code_counts(cleaned(spark, tables))


def airport_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Learned airport ids, saved as a table in a fresh run folder and re-read."""
    folder = new_run_folder(spark, "airport-dictionary")
    return save_table(E.airport_dictionary(cleaned(spark, tables)), f"{folder}/airports")


def carrier_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Learned carrier ids, saved as a table in a fresh run folder and re-read."""
    folder = new_run_folder(spark, "carrier-dictionary")
    return save_table(E.carrier_dictionary(cleaned(spark, tables)), f"{folder}/carriers")


def _learned_dictionaries(spark: SparkSession, clean: DataFrame, name: str):
    folder = new_run_folder(spark, name)
    airports, carriers = E.learn_dictionaries(clean)
    airports = save_table(airports, f"{folder}/airports")
    carriers = save_table(carriers, f"{folder}/carriers")
    return airports, carriers


def encode_airports(spark: SparkSession, tables: str) -> DataFrame:
    clean = cleaned(spark, tables)
    airports, _ = _learned_dictionaries(spark, clean, "encode-airports")
    return E.encode_airports(clean.select("Origin", "Dest"), airports)


def encode_carriers(spark: SparkSession, tables: str) -> DataFrame:
    clean = cleaned(spark, tables)
    _, carriers = _learned_dictionaries(spark, clean, "encode-carriers")
    return E.encode_carriers(clean.select(spec.CARRIER_COLUMN), carriers)


def encode_with_saved_dictionaries(spark: SparkSession, tables: str) -> DataFrame:
    """Codes encoded with the dictionaries saved by an earlier run; nothing new is assigned."""
    clean = cleaned(spark, tables).select("Origin", "Dest", spec.CARRIER_COLUMN)
    out = E.encode_airports(clean, saved_table(spark, tables, "airport_ids"))
    return E.encode_carriers(out, saved_table(spark, tables, "carrier_ids"))


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    clean = cleaned(spark, tables)
    airports, carriers = _learned_dictionaries(spark, clean, "feature-table")
    return FT.feature_table(clean, airports, carriers)


def inbound_delay_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table with how late each aircraft's previous flight arrived."""
    flights = C.clean_flights(raw_flights(spark, tables), keep=["Year"])
    airports, carriers = _learned_dictionaries(spark, flights, "inbound-delay")
    return RO.inbound_delay_features(flights, airports, carriers)


def stable_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table encoded with the saved dictionaries, so ids match between runs."""
    return FT.feature_table(cleaned(spark, tables), saved_table(spark, tables, "airport_ids"),
                            saved_table(spark, tables, "carrier_ids"))


def label_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of the ten numeric features with arrival delay, and the keep decision.

    The numeric features do not depend on the dictionaries, so they are derived from the
    cleaned flights directly, one scan and one aggregation.
    """
    clean = cleaned(spark, tables)
    return SEL.label_correlation(FT.numeric_features(clean))


def pruned_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    clean = cleaned(spark, tables)
    airports, carriers = _learned_dictionaries(spark, clean, "pruned-feature-table")
    table = FT.feature_table(clean, airports, carriers)
    kept = SEL.kept_features(SEL.label_correlation(FT.numeric_features(clean)))
    return SEL.prune_features(table, kept)


def run_preprocess(spark: SparkSession, tables: str, fit_on: str = "all") -> PreprocessRun:
    """Preprocess the flight records of `tables` into a fresh run folder."""
    folder = new_run_folder(spark, "preprocess" if fit_on == "all" else "preprocess-train-fit")
    return preprocess(spark, raw_flights(spark, tables, with_record_id=True), folder, fit_on=fit_on)


def preprocess_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test sets written as CSV, re-read as split plus feature columns."""
    return written_sets(spark, run_preprocess(spark, tables))


def leak_free_preprocess_job(spark: SparkSession, tables: str) -> DataFrame:
    """As preprocess_job, with dictionaries and pruning learned from train rows only."""
    return written_sets(spark, run_preprocess(spark, tables, fit_on="train"))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and labelled rows of each set of one preprocessing run."""
    return split_sizes(written_sets(spark, run_preprocess(spark, tables)))


def strict_numeric_cast(spark: SparkSession, tables: str) -> DataFrame:
    """The written train set re-read as text and parsed strictly (bad text fails the job)."""
    run = run_preprocess(spark, tables)
    return read_feature_csv(spark, run.train_path, strict=True).select(*run.features)
