"""Feature vectors: assembly and per-row L1 scaling.

`pyspark.ml` stages do the work inside the JVM; the array forms are for inspection and
reports, through `vector_to_array`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab import spec

FEATURES = "features"
NORM_FEATURES = "normFeatures"


def assembler(features: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    """Packs `features`, in order, into one vector; a null entry becomes NaN."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep")


def l1_normalizer(input_col: str = FEATURES, output: str = NORM_FEATURES) -> Normalizer:
    """Divides each row's vector by the sum of its absolute values."""
    return Normalizer(inputCol=input_col, outputCol=output, p=1.0)


def assemble_features(table: DataFrame, features: Sequence[str], label: str = spec.LABEL) -> DataFrame:
    """features as array<double> (nulls as NaN) next to the label."""
    vec = assembler(features).transform(table)
    return vec.select(vector_to_array(FEATURES).alias("features"), label)


def l1_normalize(table: DataFrame, features: Sequence[str], label: str = spec.LABEL) -> DataFrame:
    """features and norm_features as arrays next to the label.

    An all-zero row stays all zero; a row holding NaN is NaN in every entry.
    """
    vec = l1_normalizer().transform(assembler(features).transform(table))
    return vec.select(
        vector_to_array(FEATURES).alias("features"),
        vector_to_array(NORM_FEATURES).alias("norm_features"),
        label,
    )


def l1_normalize_arrays(df: DataFrame, column: str = "features", output: str = "norm_features") -> DataFrame:
    """The same per-row scaling written with array expressions, for array columns."""
    total = F.aggregate(column, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    scaled = F.transform(column, lambda x: F.when(total == 0, x).otherwise(x / total))
    return df.withColumn(output, scaled)
