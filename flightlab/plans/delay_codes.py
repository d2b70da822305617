"""Airport and carrier codes as the mean delay seen under them, instead of arbitrary ids.

A training row's own label must not reach its features, or a model would learn to read it there. So training rows are dealt
into folds, and each gets the means of the other folds. New flights get the means of all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.functions.text import lenient_number
from flightlab.operators import encode as E
from flightlab.operators import models as MD
from flightlab.operators import vectors as V
from flightlab.operators.split import FOLD, SPLIT, assign_folds, assign_split
from flightlab.plans.common import cleaned
from flightlab.sources.tables import save_table
from flightlab.sources.workspace import new_run_folder

CODE_COLUMNS = (*spec.AIRPORT_COLUMNS, spec.CARRIER_COLUMN)
FOLDS = 5
SUFFIX = "_delay"


def split_and_fold(rows: DataFrame) -> DataFrame:
    """`rows` with a split and, for train rows, a fold. Rows equal in all columns share both."""
    dealt = assign_folds(assign_split(rows, rows.columns), FOLDS, rows.columns)
    return dealt.withColumn(FOLD, F.when(F.col(SPLIT) == "train", F.col(FOLD)))


def _per_fold(value: Column) -> Column:
    return F.array(*[F.coalesce(F.sum(F.when(F.col(FOLD) == i, value)), F.lit(0.0)) for i in range(FOLDS)])


def code_sums(dealt: DataFrame, columns: Sequence[str] = CODE_COLUMNS, label: str = spec.LABEL) -> DataFrame:
    """Sums and counts of the label per fold, for each column and code; the row without a column is over all train rows."""
    pairs = F.array(F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("code")),
                    *[F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in columns])
    return (dealt.where(F.col(FOLD).isNotNull()).select(FOLD, label, F.inline(pairs))
            .where("column IS NULL OR code IS NOT NULL").groupBy("column", "code")
            .agg(_per_fold(F.col(label)).alias("sums"), _per_fold(F.lit(1.0)).alias("counts")))


def _mean(sums: Column, counts: Column) -> Column:
    """The mean label of a row's learning rows: all folds but its own. Null if there are none."""
    def rest(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) - F.coalesce(F.get(parts, F.col(FOLD)), F.lit(0.0))
    return F.try_divide(rest(sums), rest(counts))


def encode_delays(dealt: DataFrame, sums: DataFrame, columns: Sequence[str] = CODE_COLUMNS) -> DataFrame:
    """`dealt` (with a fold, null for rows not learned from) plus <column>_delay for each column.

    A null code, or one that no learning row has, gets the mean of all learning rows.
    """
    whole = sums.where("column IS NULL").first()
    overall = F.lit(None).cast("double") if whole is None else _mean(
        F.array(*map(F.lit, whole["sums"])), F.array(*map(F.lit, whole["counts"])))
    out = dealt
    for c in columns:
        lookup = E.sized_broadcast(sums.where(F.col("column") == c).select(F.col("code").alias("_code"), "sums", "counts"))
        out = out.join(lookup, F.col(c) == F.col("_code"), "left").withColumn(
            c + SUFFIX, F.coalesce(_mean(F.col("sums"), F.col("counts")), overall)).drop("_code", "sums", "counts")
    return out


def _test_rmse(rows: DataFrame, features: Sequence[str], label: str = spec.LABEL) -> float | None:
    """Test error of least squares on `features`; a missing id counts as -1."""
    table = rows.fillna(-1, list(features))
    model = Pipeline(stages=[V.assembler(features), LinearRegression(featuresCol=V.FEATURES, labelCol=label)]).fit(
        table.where(F.col(SPLIT) == "train"))
    error = F.col("prediction") - F.col(label)
    return model.transform(table.where(F.col(SPLIT) == "test")).agg(F.sqrt(F.avg(error * error))).first()[0]


def learn_delay_codes(flights: DataFrame, folder: str) -> DataFrame:
    """Split, fold and encode cleaned flights with a numeric ArrDelay; save what scoring and comparison need.

    `folder` gets `rows` (the result), `delays` (column, code and delay learned from all train rows; the row without a column
    is for unknown codes) and `comparison` (test rmse of a linear model with these columns, and with ids).
    """
    dealt = save_table(split_and_fold(flights), f"{folder}/dealt")
    sums = save_table(code_sums(dealt), f"{folder}/sums")
    new = F.lit(None).cast("int").alias(FOLD)
    sums.select("column", "code", "sums", "counts", new).select(
        "column", "code", _mean(F.col("sums"), F.col("counts")).alias("delay")).write.parquet(f"{folder}/delays")
    encoded = [c + SUFFIX for c in CODE_COLUMNS]
    rows = save_table(encode_delays(dealt, sums).select(SPLIT, FOLD, *CODE_COLUMNS, *encoded, spec.LABEL), f"{folder}/rows")
    if not rows.where(F.col(SPLIT) == "train").isEmpty():
        airports, carriers = E.learn_dictionaries(rows.where(F.col(SPLIT) == "train"))
        ids = E.encode_carriers(E.encode_airports(rows, airports), carriers)
        results = [("mean delays", _test_rmse(rows, encoded)), ("ids", _test_rmse(ids, [c + spec.ENCODED_SUFFIX for c in CODE_COLUMNS]))]
        rows.sparkSession.createDataFrame(results, "codes string, test_rmse double").write.parquet(f"{folder}/comparison")
    return rows


def delay_encoded_codes(spark: SparkSession, tables: str) -> DataFrame:
    """All flights with a known delay, their codes replaced by out-of-fold mean delays."""
    delay = lenient_number(spec.LABEL)
    flights = cleaned(spark, tables).withColumn(spec.LABEL, delay).where(F.col(spec.LABEL).isNotNull())
    return learn_delay_codes(flights, new_run_folder(spark, "delay-codes"))
