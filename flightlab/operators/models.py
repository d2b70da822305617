"""Regression pipelines, grids and cross-validation with `pyspark.ml`.

Category ids enter the models as plain numbers (no one-hot encoding). Folds come from
a fold column (see `flightlab.operators.split.assign_folds`), so they do not depend on
partitioning, and every fold's metrics are aggregated by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators.forests import ForestCrossValidator
from flightlab.operators.moments import Moments, moments_by, total
from flightlab.operators.split import FOLD
from flightlab.operators.vectors import FEATURES, NORM_FEATURES, assembler, l1_normalizer

LINEAR = "linear"
FOREST = "random_forest"
BOOSTED = "gradient_boosted"
FAMILIES = (LINEAR, FOREST, BOOSTED)

# Folds per family.
FOLDS = {LINEAR: 5, FOREST: 2, BOOSTED: 2}

# Model fits at a time during grid search. Each fit is itself a distributed job over the
# persisted training rows; callers may ask for more at once.
TUNING_PARALLELISM = 1

# Linear fits run to their optimum. Elastic nets creep towards it over thousands of steps, but a
# step works on the small Gram matrix that one pass over the rows has gathered.
LINEAR_TOLERANCE = 1e-13
LINEAR_MAX_STEPS = 20_000


@dataclass
class Family:
    """A model family: its pipeline, its parameter grid and the names of grid columns."""

    name: str
    pipeline: Pipeline
    grid: list
    grid_columns: dict  # output column -> (param, spark type)


def linear_family(features: Sequence[str], normalize: bool = True, label: str = spec.LABEL,
                  reg_params=(0.1, 0.01), intercepts=(True, False), mixes=(0.0, 0.5, 1.0)) -> Family:
    """Elastic-net least squares; the grid is regParam x fitIntercept x elasticNetParam."""
    stages = [assembler(features)]
    feats = FEATURES
    if normalize:
        stages.append(l1_normalizer())
        feats = NORM_FEATURES
    lr = LinearRegression(featuresCol=feats, labelCol=label, tol=LINEAR_TOLERANCE, maxIter=LINEAR_MAX_STEPS)
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.fitIntercept, list(intercepts))
            .addGrid(lr.elasticNetParam, list(mixes)).build())
    cols = {"reg_param": (lr.regParam, "double"), "fit_intercept": (lr.fitIntercept, "boolean"),
            "elastic_net_param": (lr.elasticNetParam, "double")}
    return Family(LINEAR, Pipeline(stages=stages + [lr]), grid, cols)


def ridge_regression(label: str = spec.LABEL) -> LinearRegression:
    """One ridge-penalised least-squares fit on L1-scaled vectors."""
    return LinearRegression(featuresCol=NORM_FEATURES, labelCol=label, regParam=0.1, elasticNetParam=0.0,
                            fitIntercept=True)


def fit_in_one_pass(regression: LinearRegression, rows: DataFrame) -> tuple[LinearRegressionModel, Moments]:
    """A linear regression fitted on rows that hold its vectors, and the moments it was fitted from."""
    columns = regression.getFeaturesCol(), regression.getLabelCol()
    found = total(moments_by(rows.withColumn("_all", F.lit("")), "_all", *columns).values())
    return regression.fit(found.stand_in(rows.sparkSession, *columns)), found


def plain_forest(label: str = spec.LABEL) -> RandomForestRegressor:
    """One untuned forest on unscaled vectors: 20 trees of depth 5 with 10 bins."""
    return RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=20, maxDepth=5, maxBins=10,
                                 seed=spec.MODEL_SEED, featureSubsetStrategy="onethird")


def forest_family(features: Sequence[str], label: str = spec.LABEL, seed: int = spec.MODEL_SEED,
                  trees=(5, 20, 50), depths=(2, 5, 10), bins=(5, 10, 20)) -> Family:
    """Random forest on unscaled vectors; grid numTrees x maxDepth x maxBins."""
    rf = RandomForestRegressor(featuresCol=FEATURES, labelCol=label, seed=seed,
                               featureSubsetStrategy="onethird", subsamplingRate=1.0,
                               bootstrap=True, impurity="variance", cacheNodeIds=True)
    grid = (ParamGridBuilder().addGrid(rf.numTrees, list(trees)).addGrid(rf.maxDepth, list(depths))
            .addGrid(rf.maxBins, list(bins)).build())
    cols = {"num_trees": (rf.numTrees, "int"), "max_depth": (rf.maxDepth, "int"),
            "max_bins": (rf.maxBins, "int")}
    return Family(FOREST, Pipeline(stages=[assembler(features), rf]), grid, cols)


def boosted_family(features: Sequence[str], label: str = spec.LABEL, seed: int = spec.MODEL_SEED) -> Family:
    """Ten rounds of boosted trees on L1-scaled vectors; one candidate."""
    gbt = GBTRegressor(featuresCol=NORM_FEATURES, labelCol=label, seed=seed, maxIter=10,
                       maxDepth=5, maxBins=32, stepSize=0.1, lossType="squared",
                       featureSubsetStrategy="all")
    pipe = Pipeline(stages=[assembler(features), l1_normalizer(), gbt])
    return Family(BOOSTED, pipe, [{}], {"max_iter": (gbt.maxIter, "int")})


def family(name: str, features: Sequence[str], **kw) -> Family:
    return {LINEAR: linear_family, FOREST: forest_family, BOOSTED: boosted_family}[name](features, **kw)


def rmse_evaluator(label: str = spec.LABEL) -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")


class LinearCrossValidator(CrossValidator):
    """Cross-validation of a linear regression whose folds are read once, for all grid points together."""

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        lr, grid, k = self.getEstimator(), self.getEstimatorParamMaps(), self.getNumFolds()
        columns = lr.getFeaturesCol(), lr.getLabelCol()
        folds = moments_by(dataset, self.getFoldCol(), *columns)
        scores = np.zeros((k, len(grid)))
        for f in range(k):
            rows = total(m for name, m in folds.items() if name != str(f)).stand_in(dataset.sparkSession, *columns).persist()
            for i, model in lr.fitMultiple(rows, grid):
                scores[f, i] = np.sqrt(folds[str(f)].squared_error(model.coefficients.toArray(), model.intercept))
            rows.unpersist()
        best = grid[int(np.argmin(scores.mean(axis=0)))]
        model = lr.fit(total(folds.values()).stand_in(dataset.sparkSession, *columns), best)
        return self._copyValues(CrossValidatorModel(model, [float(s) for s in scores.mean(axis=0)], stdMetrics=[
            float(s) for s in scores.std(axis=0)]))


def cross_validator(fam: Family, k: int, label: str = spec.LABEL, parallelism: int = 1) -> CrossValidator:
    """k-fold search over the family's grid on rows that already hold its vectors.

    Folds are read from the `fold` column.
    """
    validator = {LINEAR: LinearCrossValidator, FOREST: ForestCrossValidator}.get(fam.name, CrossValidator)
    return validator(estimator=fam.pipeline.getStages()[-1], estimatorParamMaps=fam.grid,
                     evaluator=rmse_evaluator(label), numFolds=k, foldCol=FOLD,
                     parallelism=parallelism)


def with_vectors(fam: Family, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """`keep` columns and the vectors the family's regressor reads."""
    *steps, regressor = fam.pipeline.getStages()
    return PipelineModel(steps).transform(df).select(*keep, regressor.getFeaturesCol())


def whole_pipeline(fam: Family, tuned: CrossValidatorModel) -> CrossValidatorModel:
    """The tuned model with the vector steps before it, so that it scores plain feature rows."""
    tuned.bestModel = PipelineModel([*fam.pipeline.getStages()[:-1], tuned.bestModel])
    return tuned


def grid_scores(spark, fam: Family, avg_metrics: Sequence[float]) -> DataFrame:
    """One row per grid point: its parameters and avg_rmse."""
    rows = []
    for params, score in zip(fam.grid, avg_metrics):
        row = {}
        for name, (param, _t) in fam.grid_columns.items():
            row[name] = params[param] if param in params else fam.pipeline.getStages()[-1].getOrDefault(param)
        row["avg_rmse"] = float(score)
        rows.append(row)
    schema = ", ".join(f"{n} {t}" for n, (_p, t) in fam.grid_columns.items()) + ", avg_rmse double"
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def best_params(fam: Family, avg_metrics: Sequence[float]) -> tuple[dict, float]:
    """The grid point with the lowest mean RMSE (first on ties) as {column: value}, and its score."""
    i = min(range(len(avg_metrics)), key=lambda j: avg_metrics[j])
    params = fam.grid[i]
    est = fam.pipeline.getStages()[-1]
    out = {n: (params[p] if p in params else est.getOrDefault(p)) for n, (p, _t) in fam.grid_columns.items()}
    return out, float(avg_metrics[i])


def named_coefficients(spark, pipeline_model, features: Sequence[str]) -> DataFrame:
    """term, coefficient: one row per feature in model order, then 'intercept'."""
    lr = pipeline_model.stages[-1]
    coefs = [float(v) for v in lr.coefficients.toArray()]
    rows = list(zip(features, coefs)) + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Model predictions next to `keep` columns; vector columns are not returned."""
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))
