"""Preprocessing job: raw flight records to train and test feature tables.

Order of work (three passes over the raw records):
  1. clean (drop leakage columns, null spellings, cancelled flights) and learn the
     airport and carrier dictionaries, which are saved;
  2. compute the label correlations of the ten numeric features in one aggregation and
     save the decisions;
  3. build the feature table, drop the weak features, split by a salted hash of each
     record's storage position and write both sets in one partitioned CSV write.

With `fit_on="train"` the split comes first and dictionaries and pruning are learned
from train rows only, so test labels cannot influence them.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import clean as C
from flightlab.operators import encode as E
from flightlab.operators import features as FT
from flightlab.operators import selection as SEL
from flightlab.operators.split import SPLIT, assign_split
from flightlab.sources.raw import RECORD_ID, read_flight_records
from flightlab.sources.tables import read_csv_text, save_table, write_csv, parse_numbers


@dataclass
class PreprocessRun:
    """Where a preprocessing run put its outputs, and what it learned."""

    folder: str
    train_path: str
    test_path: str
    airports_path: str
    carriers_path: str
    selection_path: str
    features: list  # columns of the written sets, label last

    def save(self) -> None:
        from pyspark.sql import SparkSession as _S
        spark = _S.getActiveSession()
        spark.createDataFrame([(json.dumps(asdict(self)),)], "run string").write.mode(
            "overwrite").text(f"{self.folder}/run")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "PreprocessRun":
        return PreprocessRun(**json.loads(spark.read.text(f"{folder}/run").first()[0]))


def preprocess(
    spark: SparkSession,
    raw: DataFrame,
    folder: str,
    fit_on: str = "all",
    train_share: float = spec.TRAIN_SHARE,
    seed: int = spec.SPLIT_SEED,
) -> PreprocessRun:
    """Run preprocessing on `raw` (with a `record_id` column) into `folder`.

    Writes `folder/sets/split=train` and `folder/sets/split=test` (header CSV),
    `folder/dictionaries/{airports,carriers}` and `folder/selection` (Parquet).
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    clean = C.clean_flights(raw, keep=[RECORD_ID])
    if fit_on == "train":
        clean = assign_split(clean, RECORD_ID, train_share, seed)
        learn_from = clean.where(F.col(SPLIT) == "train")
    else:
        learn_from = clean
    airports, carriers = E.learn_dictionaries(learn_from)
    airports = save_table(airports, f"{folder}/dictionaries/airports")
    carriers = save_table(carriers, f"{folder}/dictionaries/carriers")
    keep = [RECORD_ID, SPLIT] if fit_on == "train" else [RECORD_ID]
    # Correlations need only the numeric features, so this pass skips the lookups.
    corr = save_table(SEL.label_correlation(FT.numeric_features(learn_from)), f"{folder}/selection")
    table = FT.feature_table(clean, airports, carriers, keep=keep)
    kept = SEL.kept_features(corr)
    pruned = SEL.prune_features(table, kept)
    if fit_on == "all":
        pruned = assign_split(pruned, RECORD_ID, train_share, seed)
    features = [c for c in pruned.columns if c not in (RECORD_ID, SPLIT)]
    write_csv(pruned.select(*features, SPLIT), f"{folder}/sets", partition_by=[SPLIT])
    run = PreprocessRun(
        folder=folder,
        train_path=f"{folder}/sets/{SPLIT}=train",
        test_path=f"{folder}/sets/{SPLIT}=test",
        airports_path=f"{folder}/dictionaries/airports",
        carriers_path=f"{folder}/dictionaries/carriers",
        selection_path=f"{folder}/selection",
        features=features,
    )
    run.save()
    return run


def preprocess_files(spark: SparkSession, raw_path: str, folder: str, fmt: str = "parquet",
                     **kw) -> PreprocessRun:
    """`preprocess` over raw flight files (Parquet or header CSV)."""
    raw = read_flight_records(spark, raw_path, fmt=fmt, with_record_id=True)
    return preprocess(spark, raw, folder, **kw)


def written_sets(spark: SparkSession, run: PreprocessRun, strict: bool = True) -> DataFrame:
    """Both written sets re-read: split, then the feature columns as doubles."""
    train = read_csv_text(spark, run.train_path).withColumn(SPLIT, F.lit("train"))
    test = read_csv_text(spark, run.test_path).withColumn(SPLIT, F.lit("test"))
    both = train.unionByName(test)
    return parse_numbers(both.select(SPLIT, *run.features), strict=strict, columns=run.features)
