"""Scoring jobs: saved models applied to feature tables and to the departure feed.

Scoring learns nothing from the rows it scores: fill values, feature order and the
model come from the saved bundle, dictionaries and kept columns from the preprocessing
run that produced the training set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import clean as C
from flightlab.operators import features as FT
from flightlab.operators import impute as IM
from flightlab.operators import models as MD
from flightlab.plans import prepare as PP
from flightlab.plans.common import table_path
from flightlab.plans.preprocess import PreprocessRun
from flightlab.operators.profiling import utc_month
from flightlab.operators.split import SPLIT, assign_split
from flightlab.plans.common import raw_flights
from flightlab.plans.train import train_family
from flightlab.sources.models import ModelBundle
from flightlab.sources.raw import RECORD_ID, select_raw_columns
from flightlab.sources.tables import parse_numbers, read_csv_text, save_table, write_csv
from flightlab.sources.workspace import new_run_folder


def predict(bundle: ModelBundle, table: DataFrame) -> DataFrame:
    """Filled features, the label when present, and prediction; one row per input row.

    Pruned columns need not be present beyond those the model uses; unlabelled rows
    are scored too.
    """
    fills = bundle.fill_values()
    cols = list(bundle.features) + ([bundle.label] if bundle.label in table.columns else [])
    filled = IM.apply_fill(table.select(*cols), fills, bundle.label, drop_unlabelled=False)
    return MD.score(bundle.model, filled, cols)


def predict_files(spark: SparkSession, bundle_folder: str, input_path: str, output_path: str) -> DataFrame:
    """Score a feature CSV folder (parsed strictly) with a saved bundle; write header CSV."""
    bundle = ModelBundle.load(spark, bundle_folder)
    table = parse_numbers(read_csv_text(spark, input_path), strict=True)
    write_csv(predict(bundle, table), output_path)
    return parse_numbers(read_csv_text(spark, output_path), strict=True)


def score_departures(departures: DataFrame, run: PreprocessRun, bundle: ModelBundle,
                     spark: SparkSession) -> DataFrame:
    """Predictions for cleaned departure messages, encoded with the training dictionaries."""
    raw = select_raw_columns(departures, metadata=spec.DEPARTURE_METADATA)
    clean = C.clean_flights(raw, keep=list(spec.DEPARTURE_METADATA))
    airports = spark.read.parquet(run.airports_path)
    carriers = spark.read.parquet(run.carriers_path)
    codes = [F.col(c) for c in ("Origin", "Dest", spec.CARRIER_COLUMN)]
    table = FT.feature_table(clean, airports, carriers,
                             keep=[*spec.DEPARTURE_METADATA, *codes])
    fills = bundle.fill_values()
    filled = IM.apply_fill(table.withColumns({
        "origin_known": F.col("Origin_t").isNotNull(),
        "dest_known": F.col("Dest_t").isNotNull(),
        "carrier_known": F.col("UniqueCarrier_t").isNotNull()}), fills, bundle.label,
        drop_unlabelled=False)
    keep = [*spec.DEPARTURE_METADATA, "Origin", "Dest", spec.CARRIER_COLUMN,
            "origin_known", "dest_known", "carrier_known"]
    return MD.score(bundle.model, filled, keep)


def _trained_linear(spark: SparkSession, tables: str):
    run = PP.run_preprocess(spark, tables)
    folder = new_run_folder(spark, "train-linear")
    result = train_family(spark, run, MD.LINEAR, folder)
    return run, folder, result


def predict_job(spark: SparkSession, tables: str) -> DataFrame:
    """The test set re-read as text, scored by the reloaded linear bundle, written as CSV."""
    run, folder, _result = _trained_linear(spark, tables)
    return predict_files(spark, f"{folder}/bundle", run.test_path, f"{folder}/predictions")


def score_departures_job(spark: SparkSession, tables: str) -> DataFrame:
    """Departure messages scored with the linear model and the training run's artefacts."""
    run, folder, _result = _trained_linear(spark, tables)
    bundle = ModelBundle.load(spark, f"{folder}/bundle")
    departures = spark.read.parquet(table_path(tables, "departures"))
    return save_table(score_departures(departures, run, bundle, spark), f"{folder}/departures")


def monthly_holdout_error(spark: SparkSession, raw: DataFrame, run: PreprocessRun,
                          bundle: ModelBundle, train_share: float = spec.TRAIN_SHARE,
                          seed: int = spec.SPLIT_SEED) -> DataFrame:
    """Error of a saved model on the run's hold-out flights, per UTC delivery month.

    `raw` must carry `record_id` and `arrived_at`. The hold-out rows are the ones the
    preprocessing run wrote to its test set (the same salted hash of `record_id`),
    rebuilt from the raw records so that each keeps the month its file landed in; they
    are encoded with the run's dictionaries and filled with the bundle's fill values.
    One row per month: rows, rmse, mae and mean_error (prediction minus label).
    """
    clean = C.clean_flights(raw, keep=[RECORD_ID, "arrived_at"])
    held = assign_split(clean, RECORD_ID, train_share, seed).where(F.col(SPLIT) == "test")
    table = FT.feature_table(held, spark.read.parquet(run.airports_path),
                             spark.read.parquet(run.carriers_path),
                             keep=[utc_month("arrived_at").alias("delivery_month")])
    label = bundle.label
    filled = IM.apply_fill(table.select("delivery_month", *bundle.features, label),
                           bundle.fill_values(), label)
    err = F.col("prediction") - F.col(label)
    return MD.score(bundle.model, filled, ["delivery_month", label]).groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
    )


def model_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out error of the tuned linear model per delivery month, against its overall
    hold-out and cross-validated errors.

    A month whose rmse_vs_holdout rises well above 1 is one the model fits worse than
    the data it was chosen on: a sign that retraining is due.
    """
    run, folder, result = _trained_linear(spark, tables)
    bundle = ModelBundle.load(spark, f"{folder}/bundle")
    raw = raw_flights(spark, tables, with_record_id=True)
    monthly = save_table(monthly_holdout_error(spark, raw, run, bundle), f"{folder}/monthly")
    # Two numbers reach the driver: the pooled hold-out RMSE and the chosen CV score.
    pooled = monthly.agg(F.sqrt(F.sum(F.col("rows") * F.col("rmse") * F.col("rmse"))
                                / F.sum("rows")).alias("r")).first()["r"]
    _params, cv_rmse = result.best()
    holdout = F.lit(pooled).cast("double")
    return monthly.select(
        "delivery_month", "rows", "rmse", "mae", "mean_error",
        holdout.alias("holdout_rmse"), F.lit(cv_rmse).cast("double").alias("cv_rmse"),
        F.try_divide(F.col("rmse"), holdout).alias("rmse_vs_holdout"),
    )
