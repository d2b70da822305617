"""Model jobs over the flight tables: training, tuning reports, fits and scoring.

Each function takes the session and a folder of Parquet tables. Jobs that depend on a
preprocessing run start one in a fresh run folder under the shared checkpoint folder,
so every call works from the given tables alone and saves what it learns there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import impute as IM
from flightlab.operators import models as MD
from flightlab.operators import vectors as V
from flightlab.operators.importance import permutation_importance
from flightlab.operators.split import FOLD
from flightlab.plans import prepare as PP
from flightlab.plans.train import prepare_sets, spread, train_family, training_report
from flightlab.sources.models import ModelBundle
from flightlab.sources.tables import read_csv_text, save_table
from flightlab.sources.workspace import new_run_folder


def _train(spark: SparkSession, tables: str, name: str, **kw):
    run = PP.run_preprocess(spark, tables)
    folder = new_run_folder(spark, f"train-{name}")
    return train_family(spark, run, name, folder, **kw)


def train_linear_job(spark: SparkSession, tables: str) -> DataFrame:
    """Elastic-net linear regression tuned by 5-fold CV over 12 points; test metrics."""
    return training_report(_train(spark, tables, MD.LINEAR))


def train_forest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest tuned by 2-fold CV over 27 points; test metrics."""
    return training_report(_train(spark, tables, MD.FOREST))


def train_boosted_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten-round boosted trees scored by 2-fold CV, refitted; test metrics."""
    return training_report(_train(spark, tables, MD.BOOSTED))


def _cv_scores(spark: SparkSession, tables: str, name: str, **kw) -> DataFrame:
    result = _train(spark, tables, name, **kw)
    scores = MD.grid_scores(spark, result.family, result.avg_metrics)
    if name == MD.BOOSTED:
        return scores.select(F.lit(10).cast("int").alias("max_iter"), "avg_rmse")
    return scores


def linear_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean fold RMSE of each of the 12 linear grid points (L1-scaled vectors)."""
    return _cv_scores(spark, tables, MD.LINEAR)


def linear_cv_scores_unnormalized(spark: SparkSession, tables: str) -> DataFrame:
    """Mean fold RMSE of each linear grid point on unscaled vectors."""
    return _cv_scores(spark, tables, MD.LINEAR, normalize=False)


def forest_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean fold RMSE of each of the 27 forest grid points."""
    return _cv_scores(spark, tables, MD.FOREST)


def boosted_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean fold RMSE of the single boosted-tree candidate."""
    return _cv_scores(spark, tables, MD.BOOSTED)


def best_linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Named coefficients and intercept of the tuned linear model."""
    result = _train(spark, tables, MD.LINEAR)
    return MD.named_coefficients(spark, result.bundle.model.bestModel, result.bundle.features)


def holdout_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Filled labelled test rows with the tuned linear model's prediction and error."""
    result = _train(spark, tables, MD.LINEAR)
    folder = new_run_folder(spark, "holdout-predictions")
    pred = save_table(result.test_predictions(), f"{folder}/predictions")
    return pred.withColumn("error", F.col("prediction") - F.col(spec.LABEL))


def model_family_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """The three families trained on one split, with their CV and test errors."""
    run = PP.run_preprocess(spark, tables)
    reports = []
    for order, name in enumerate(MD.FAMILIES):
        folder = new_run_folder(spark, f"compare-{name}")
        result = train_family(spark, run, name, folder)
        rep = save_table(training_report(result), f"{folder}/report")
        reports.append(rep.select("model", "cv_rmse", "rmse", "mae", "r2", "explained_variance",
                                  "test_rows", F.lit(order).alias("_order")))
    allrep = reports[0].unionByName(reports[1]).unionByName(reports[2])
    from pyspark.sql.window import Window
    w = Window.orderBy("rmse", "_order")
    return allrep.withColumn("best", F.row_number().over(w) == 1).drop("_order")


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Features of the tuned forest by how much its hold-out error grows when each is shuffled."""
    run = PP.run_preprocess(spark, tables)
    folder = new_run_folder(spark, "forest-importance")
    test = train_family(spark, run, MD.FOREST, folder).test
    bundle = ModelBundle.load(spark, f"{folder}/bundle")
    return permutation_importance(bundle.model, test, bundle.features, bundle.label)


def cv_fold_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per fold of the 5-fold assignment over the linear training rows."""
    run = PP.run_preprocess(spark, tables)
    sets = prepare_sets(spark, run, new_run_folder(spark, "cv-folds"), MD.FOLDS[MD.LINEAR])
    try:
        folder = new_run_folder(spark, "cv-folds-report")
        return save_table(sets.train.groupBy(FOLD).agg(F.count(F.lit(1)).alias("rows")),
                          f"{folder}/folds")
    finally:
        sets.release()


def label_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty labels of the linear training rows (a preview; the limit is the feature)."""
    run = PP.run_preprocess(spark, tables)
    sets = prepare_sets(spark, run, new_run_folder(spark, "label-preview"), MD.FOLDS[MD.LINEAR])
    try:
        folder = new_run_folder(spark, "label-preview-report")
        return save_table(sets.train.select(spec.LABEL).limit(20), f"{folder}/labels")
    finally:
        sets.release()


# --- Imputation and single fits over the whole pruned feature table ------------------

def _pruned(spark: SparkSession, tables: str) -> DataFrame:
    """The pruned feature table, saved for jobs that pass over it more than once."""
    folder = new_run_folder(spark, "pruned-features")
    return save_table(PP.pruned_feature_table(spark, tables), f"{folder}/features")


def drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    return IM.complete_rows(PP.pruned_feature_table(spark, tables))


def legacy_training_input(spark: SparkSession, tables: str) -> DataFrame:
    """Train rows of one preprocessing run, filled the way the original training step did.

    Kept so that metrics of new models can be compared with reports made from the
    original training input; see `legacy_fill` for what that step did to the rows.
    """
    run = PP.run_preprocess(spark, tables)
    return IM.legacy_fill(read_csv_text(spark, run.train_path), spec.NUMERIC_FEATURES)


def _numeric_kept(df: DataFrame) -> list:
    return [c for c in IM.feature_columns(df) if spec.feature_role(c) == "numeric"]


def complete_row_means(spark: SparkSession, tables: str) -> DataFrame:
    df = _pruned(spark, tables)
    return IM.complete_row_means(df, _numeric_kept(df))


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    return IM.value_counts(_pruned(spark, tables), spec.CATEGORICAL_FEATURES)


def column_mode(spark: SparkSession, tables: str) -> DataFrame:
    return IM.column_mode(IM.value_counts(_pruned(spark, tables), spec.CATEGORICAL_FEATURES))


def imputation_fill_values(spark: SparkSession, tables: str) -> DataFrame:
    """Fill values learned on all pruned feature rows, saved for later scoring."""
    df = _pruned(spark, tables)
    folder = new_run_folder(spark, "fill-values")
    return save_table(IM.fit_fill_values(df), f"{folder}/fills")


def _imputed(spark: SparkSession, tables: str) -> DataFrame:
    df = _pruned(spark, tables)
    fills = IM.fill_map(IM.fit_fill_values(df))
    folder = new_run_folder(spark, "imputed-features")
    return save_table(IM.apply_fill(df, fills), f"{folder}/features")


def impute_features(spark: SparkSession, tables: str) -> DataFrame:
    """Pruned feature rows with missing features filled and unlabelled rows dropped."""
    return _imputed(spark, tables)


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    df = PP.pruned_feature_table(spark, tables)
    return V.assemble_features(df, IM.feature_columns(df))


def l1_normalize(spark: SparkSession, tables: str) -> DataFrame:
    df = PP.pruned_feature_table(spark, tables)
    return V.l1_normalize(df, IM.feature_columns(df))


def _single_fit(spark: SparkSession, tables: str, estimator, normalize: bool):
    from pyspark.ml import Pipeline
    df = _imputed(spark, tables)
    df = spread(df, 1, df.count()).persist(StorageLevel.MEMORY_AND_DISK)
    feats = IM.feature_columns(df)
    stages = [V.assembler(feats)] + ([V.l1_normalizer()] if normalize else []) + [estimator]
    model = Pipeline(stages=stages).fit(df)
    return df, feats, model


def linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Ridge regression (regParam 0.1) on L1-scaled filled rows: named coefficients."""
    df, feats, model = _single_fit(spark, tables, MD.ridge_regression(), True)
    df.unpersist()
    return MD.named_coefficients(spark, model, feats)


def linear_fit_elastic_net(spark: SparkSession, tables: str) -> DataFrame:
    """Elastic net (regParam 0.01, mix 0.5) on L1-scaled filled rows: named coefficients."""
    from pyspark.ml.regression import LinearRegression
    lr = LinearRegression(featuresCol=V.NORM_FEATURES, labelCol=spec.LABEL, regParam=0.01,
                          elasticNetParam=0.5, fitIntercept=True, tol=MD.LINEAR_TOLERANCE,
                          maxIter=MD.LINEAR_MAX_STEPS)
    df, feats, model = _single_fit(spark, tables, lr, True)
    df.unpersist()
    return MD.named_coefficients(spark, model, feats)


def forest_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 10 bins) scored on its own training rows."""
    df, _feats, model = _single_fit(spark, tables, MD.plain_forest(), False)
    folder = new_run_folder(spark, "forest-fit")
    out = save_table(MD.score(model, df, [spec.LABEL]), f"{folder}/predictions")
    df.unpersist()
    return out


def boosted_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees (10 rounds, depth 5) on L1-scaled rows, scored on its training rows."""
    from pyspark.ml.regression import GBTRegressor
    gbt = GBTRegressor(featuresCol=V.NORM_FEATURES, labelCol=spec.LABEL, maxIter=10, maxDepth=5,
                       maxBins=32, stepSize=0.1, seed=spec.MODEL_SEED, featureSubsetStrategy="all")
    df, _feats, model = _single_fit(spark, tables, gbt, True)
    folder = new_run_folder(spark, "boosted-fit")
    out = save_table(MD.score(model, df, [spec.LABEL]), f"{folder}/predictions")
    df.unpersist()
    return out
