"""Scans of raw flight files.

Raw records are text exactly as a header CSV is read. Columns are matched by name, so
their stored order does not matter; the required flight columns must exist and the
optional ones read as null when absent.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import spec

# Column carrying a stable position of each raw record: a hash of the file it was read
# from and its row number there. It depends on where a record was stored, never on its
# values, and is the same however the scan is split into tasks.
RECORD_ID = "record_id"


class MissingColumnsError(ValueError):
    """A raw flight source lacks required columns."""


def _text_projection(
    df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    metadata: Sequence[str],
) -> list[Column]:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"raw flight source lacks required columns: {missing}")
    out = [F.col(m) for m in metadata if m in present]
    for c in columns:
        out.append(F.col(c).cast("string").alias(c) if c in present
                   else F.lit(None).cast("string").alias(c))
    return out


def select_raw_columns(
    df: DataFrame,
    columns: Sequence[str] = spec.RAW_FLIGHT_COLUMNS,
    required: Sequence[str] = spec.REQUIRED_COLUMNS,
    metadata: Sequence[str] = spec.FLIGHT_METADATA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project any frame of raw records onto the fixed all-text flight layout.

    Metadata columns present in `df` come first, then the named flight columns as text
    (absent optional ones as null), then `keep` columns. Fails when a required column is
    missing.
    """
    proj = _text_projection(df, columns, required, metadata)
    return df.select(*proj, *[F.col(k) for k in keep])


def delivery_name(path: str = "_metadata.file_path") -> Column:
    """The delivery a file belongs to: NAME if it lies in a folder `batch_file=NAME`, else its path."""
    def decoded(c):
        return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    file = decoded(F.col(path))
    folder = F.regexp_extract(file, "/batch_file=([^/]+)/", 1)
    return F.when(folder == "", file).otherwise(decoded(folder))


def first_lines(spark: SparkSession, path: str, at_once: int = 32) -> dict[str, list[str]]:
    """The files under `path` by their first line that is not blank; files without one are left out.

    Files are listed by Spark and opened only for that line, so the cost grows with their number, not their size.
    """
    java, hadoop = spark._jvm.java.io, spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(file: str) -> str | None:
        place = hadoop.fs.Path(file)
        stream = place.getFileSystem(conf).open(place)
        try:
            codec = codecs.getCodec(place)
            lines = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            line = lines.readLine()
            while line is not None and not line.strip("\ufeff \t"):
                line = lines.readLine()
            return line and line.removeprefix("\ufeff")
        finally:
            stream.close()

    files = sorted(r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect())
    out: dict[str, list[str]] = {}
    with ThreadPoolExecutor(at_once) as pool:
        for file, line in zip(files, pool.map(first_line, files)):
            if line is not None:
                out.setdefault(line, []).append(file)
    return out


def read_csv_by_name(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Header CSV files as text, each value in the column that its own file's header names.

    Spark gives all files of one scan the first header's order. So the headers are read first,
    and files with the same one are scanned together. Empty fields and columns that a file lacks
    are null; a file that lacks a `required` column fails the read. Quotes inside quoted fields are
    doubled. Files without a `batch_file` column get their delivery's name there.
    """
    headers = first_lines(spark, path)
    reader = spark.read.options(header=True, inferSchema=False, escape='"')
    if not headers:
        return reader.csv(path)
    out = None
    for header, files in sorted(headers.items()):
        names = next(csv.reader([header]), [])
        if lacking := [c for c in required if c not in names]:
            raise MissingColumnsError(f"{files[0]} lacks required columns: {', '.join(lacking)}")
        part = reader.csv(files)
        values = [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in part.columns]
        if "batch_file" not in part.columns:
            values.insert(0, delivery_name().alias("batch_file"))
        part = part.select(*values, "_metadata")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def read_flight_records(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    with_record_id: bool = False,
    columns: Sequence[str] = spec.RAW_FLIGHT_COLUMNS,
    required: Sequence[str] = spec.REQUIRED_COLUMNS,
    metadata: Sequence[str] = spec.FLIGHT_METADATA,
) -> DataFrame:
    """Read raw flight records from Parquet or header CSV with a fixed all-text schema.

    CSV is read without type inference, so every column is text, and by the names in each
    file's own header. With `with_record_id`, a `record_id` column holds a hash
    of the source file and the record's position: its row number for Parquet, so the
    id is the same however the scan is split into tasks; for CSV, which has no row
    number, the scan position, stable for the same files and split settings. The id
    never depends on record values.
    """
    if fmt == "csv":
        df = read_csv_by_name(spark, path, required)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported raw flight format: {fmt}")
    keep: list[str] = []
    if with_record_id:
        if fmt == "parquet":
            position = F.col("_metadata.row_index")
        else:
            position = F.monotonically_increasing_id()
        df = df.withColumn(RECORD_ID, F.xxhash64(F.col("_metadata.file_path"), position))
        keep = [RECORD_ID]
    return select_raw_columns(df, columns, required, metadata, keep)
