"""Training jobs: fill, vectorise, cross-validate, refit, report and save.

Inputs are the train and test CSV sets of a preprocessing run, re-read as text and
parsed strictly. Fill values are learned on complete train rows only and applied to
both sets; unlabelled rows are dropped; the label is never filled. The prepared
training frame is persisted once and reused by every fold and grid point, and
released at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import impute as IM
from flightlab.operators import models as MD
from flightlab.operators.metrics import regression_metrics
from flightlab.operators.split import FOLD, assign_folds
from flightlab.plans.preprocess import PreprocessRun
from flightlab.sources.models import ModelBundle
from flightlab.sources.tables import read_csv_text, read_feature_csv, save_table


# A task of a tree fit holds its rows with a count for every tree, so large sets need more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, min_partitions: int, rows: int = 0) -> DataFrame:
    """`df` over at least `min_partitions` tasks, and enough for its `rows`; left as is when it already has as many.

    Every fit passes over the training rows many times, so a set read from a few large
    files is spread once before it is persisted.
    """
    wanted = max(min_partitions, -(-rows // ROWS_PER_TASK))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


@dataclass
class TrainingSets:
    features: list
    fills: DataFrame
    train: DataFrame  # filled, labelled, with a fold column; over `persisted`
    test: DataFrame  # filled, labelled
    train_rows: int
    persisted: DataFrame  # parsed train rows with their fold

    def release(self) -> None:
        self.persisted.unpersist()


def prepare_sets(spark: SparkSession, run: PreprocessRun, folder: str, k: int,
                 label: str = spec.LABEL, many_passes: bool = True) -> TrainingSets:
    """Read both sets strictly, add folds, learn fill values on train rows, fill.

    The parsed train rows are persisted once with their fold; fill values are learned
    from that copy, and the fill is a projection over it, so the CSV is parsed once.
    Rows for fits with `many_passes` are dealt to tasks of limited size, which shuffles them.
    """
    train_raw = read_feature_csv(spark, run.train_path, strict=True).select(*run.features)
    test_raw = read_feature_csv(spark, run.test_path, strict=True).select(*run.features)
    features = IM.feature_columns(train_raw, label)
    base = assign_folds(train_raw, k, key=run.features)
    held = read_csv_text(spark, run.train_path).count() if many_passes else 0
    base = spread(base, spark.sparkContext.defaultParallelism, held)
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    fills = save_table(IM.fit_fill_values(base.drop(FOLD), features, label), f"{folder}/fills")
    fmap = IM.fill_map(fills)
    train = IM.apply_fill(base, fmap, label)
    rows = train.count()
    test = IM.apply_fill(test_raw, fmap, label)
    return TrainingSets(features, fills, train, test, rows, base)


@dataclass
class TrainResult:
    family: MD.Family
    bundle: ModelBundle
    avg_metrics: list
    train_rows: int
    test: DataFrame

    def best(self) -> tuple[dict, float]:
        return MD.best_params(self.family, self.avg_metrics)

    def test_predictions(self) -> DataFrame:
        keep = [*self.bundle.features, self.bundle.label]
        return MD.score(self.bundle.model, self.test, keep)


def train_family(spark: SparkSession, run: PreprocessRun, name: str, folder: str,
                 parallelism: int | None = None, normalize: bool = True,
                 label: str = spec.LABEL, **grid) -> TrainResult:
    """Cross-validate family `name` on the run's train set, refit the best, save the bundle.

    `parallelism` is the number of concurrent fits (default: one).
    """
    k = MD.FOLDS[name]
    if parallelism is None:
        parallelism = MD.TUNING_PARALLELISM
    one_pass = name == MD.LINEAR  # linear tuning reads its rows once, whatever the grid
    sets = prepare_sets(spark, run, folder, k, label, many_passes=not one_pass)
    try:
        kw = dict(grid)
        if name == MD.LINEAR:
            kw["normalize"] = normalize
        fam = MD.family(name, sets.features, label=label, **kw)
        # Filling, assembling and scaling learn nothing during tuning: they run once, not per fit.
        vectors = MD.with_vectors(fam, sets.train, [label, FOLD])
        if not one_pass:
            vectors.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tuned = MD.cross_validator(fam, k, label, parallelism).fit(vectors)
        finally:
            vectors.unpersist()
        model = MD.whole_pipeline(fam, tuned)
        bundle = ModelBundle(name, sets.features, label, model, sets.fills)
        bundle.save(f"{folder}/bundle")
        return TrainResult(fam, bundle, list(model.avgMetrics), sets.train_rows, sets.test)
    finally:
        sets.release()


def training_report(result: TrainResult) -> DataFrame:
    """One row: model, the chosen grid point, cv_rmse, row counts and test metrics."""
    params, cv_rmse = result.best()
    metrics = regression_metrics(result.test_predictions(), result.bundle.label)
    cols = [F.lit(result.family.name).alias("model")]
    for n, (_p, t) in result.family.grid_columns.items():
        if result.family.name == MD.BOOSTED:
            continue
        cols.append(F.lit(params[n]).cast(t).alias(n))
    cols += [F.lit(cv_rmse).cast("double").alias("cv_rmse"),
             F.lit(result.train_rows).cast("long").alias("train_rows"),
             F.col("rows").cast("long").alias("test_rows"),
             "rmse", "mae", "r2", "explained_variance"]
    return metrics.select(*cols)
