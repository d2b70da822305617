"""Shared helpers of the jobs: table locations and the cleaned-flight inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlab.operators import clean as C
from flightlab.sources.raw import read_flight_records


def table_path(tables: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def raw_flights(spark: SparkSession, tables: str, with_record_id: bool = False) -> DataFrame:
    return read_flight_records(spark, table_path(tables, "flight_records"),
                               with_record_id=with_record_id)


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    return C.clean_flights(raw_flights(spark, tables))


def saved_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))
