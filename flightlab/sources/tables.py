"""Sinks and re-reads: header CSV feature folders and saved Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.functions.text import lenient_number, strict_number


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write header CSV, overwriting. With `partition_by`, one sub-folder per value."""
    w = df.write.mode("overwrite").option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder with every column as text (no type inference)."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def parse_numbers(df: DataFrame, strict: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse text columns to double: strictly (bad text fails the job) or leniently."""
    cols = list(df.columns) if columns is None else list(columns)
    out = []
    for c in df.columns:
        if c in cols:
            out.append((strict_number(c, c) if strict else lenient_number(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def read_feature_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """A feature CSV folder re-read as text and parsed to doubles."""
    return parse_numbers(read_csv_text(spark, path), strict=strict)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting, and return the re-read table.

    The re-read cuts the lineage, so later steps start from the stored rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
