"""Loading of raw flight deliveries: header CSV files into a raw flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlab.sources.raw import read_flight_records
from flightlab.sources.tables import save_table


def load_delivery_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the rows of all delivery files under `folder` to the Parquet folder `table`.

    Every value lands in the column that its own file's header names. A file without a required
    column fails the load before anything is written; optional columns that it lacks are null.
    """
    return save_table(read_flight_records(spark, folder, fmt="csv"), table)
