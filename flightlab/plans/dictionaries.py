"""Dictionary refresh: merge saved code dictionaries with the codes seen in new flights.

Saved ids never change, including those of codes no longer seen; new codes get ids
after the largest saved id of their kind, densely in ascending code order. Saved files are
never rewritten: a refresh adds one file with the new codes, so the old dictionary stays
readable if it is interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec
from flightlab.operators import encode as E
from flightlab.plans.common import cleaned, saved_table


def refresh_dictionaries(
    spark: SparkSession, clean: DataFrame, airports_path: str, carriers_path: str
) -> DataFrame:
    """Add codes seen in `clean` to both saved dictionaries; return kind, code, id, is_new."""
    seen = E.tagged_codes(clean, {"airport": spec.AIRPORT_COLUMNS, "carrier": (spec.CARRIER_COLUMN,)}).checkpoint()
    merged = []
    for kind, path, value in (("airport", airports_path, "Origin"), ("carrier", carriers_path, spec.CARRIER_COLUMN)):
        codes = seen.where(F.col("dictionary") == kind).select(E.CODE)
        m = E.merge_dictionary(spark.read.parquet(path), codes, value).checkpoint()
        new = m.where("is_new").select(F.col(E.CODE).alias(value), "id")
        if not new.isEmpty():
            # One file appears at once or not at all; new codes are few.
            new.coalesce(1).write.mode("append").parquet(path)
        merged.append(m.select(F.lit(kind).alias("kind"), E.CODE, "id", "is_new"))
    return merged[0].unionByName(merged[1])


def dictionary_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the saved dictionaries of `tables` into a run folder and refresh them there."""
    from flightlab.sources.workspace import new_run_folder
    folder = new_run_folder(spark, "dictionary-refresh")
    airports, carriers = f"{folder}/airport_ids", f"{folder}/carrier_ids"
    saved_table(spark, tables, "airport_ids").write.parquet(airports)
    saved_table(spark, tables, "carrier_ids").write.parquet(carriers)
    return refresh_dictionaries(spark, cleaned(spark, tables), airports, carriers)
