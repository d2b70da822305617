"""Structured Streaming versions of the cleaning, feature and departure-scoring jobs.

Sources are folders where delivery files land; each is read with a fixed schema, so no
file is sampled and every delivery is parsed alike. Sinks are Parquet file sinks with a
checkpoint: the checkpoint records which files each micro-batch took and the sink log
records which batches were committed, so a stopped or failed query resumes where it
stopped and no row is lost or written twice. Late deliveries are processed like any
other; nothing is dropped for its age.
"""

from __future__ import annotations

import csv

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, LongType

from flightlab import spec
from flightlab.operators import clean as C
from flightlab.operators import features as FT
from flightlab.operators import impute as IM
from flightlab.operators import models as MD
from flightlab.sources.models import ModelBundle
from flightlab.sources.raw import delivery_name, select_raw_columns

# Fixed schemas of landed files: delivery metadata, then the 29 raw text columns.
FLIGHT_FILE_SCHEMA = StructType(
    [StructField("batch_file", StringType()), StructField("arrived_at", TimestampType())]
    + [StructField(c, StringType()) for c in spec.RAW_FLIGHT_COLUMNS]
)
DEPARTURE_FILE_SCHEMA = StructType(
    [StructField("msg_id", LongType()), StructField("received_at", TimestampType())]
    + [StructField(c, StringType()) for c in spec.RAW_FLIGHT_COLUMNS]
)

# Files taken per micro-batch: bounds the size of each batch when a backlog builds up.
MAX_FILES_PER_TRIGGER = 1000

# Spark's state store settings and the disk-backed provider bundled with Spark SQL.
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_disk_state(spark: SparkSession) -> str:
    """Keep streaming state in RocksDB unless the session chose a provider itself.

    The default provider holds every state row on the executor heap; state that grows
    with the number of keys seen (one entry per message id) belongs on executor disk,
    with only changed entries written to the checkpoint per micro-batch. A provider set
    in the session is left as it is. The choice is recorded in the query's checkpoint at
    its first start, so restarts keep the provider the state was written with.
    Returns the provider in effect.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
        if spark.conf.get(ROCKSDB_CHANGELOG, None) is None:
            spark.conf.set(ROCKSDB_CHANGELOG, "true")
    return spark.conf.get(STATE_STORE_PROVIDER)


def landed_csv_files(spark: SparkSession, folder: str, schema: StructType,
                     required=spec.REQUIRED_COLUMNS, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the rows of header CSV files, each read by the names in its own header.

    A file that lacks a required column fails the stream. Where a file does not name them,
    `batch_file` is its delivery's name and a timestamp column the time it landed; other columns are
    null. Spark's CSV stream goes by position, so Arrow's reader parses each file whole: a
    delivery should fit in a task's memory.
    """
    files = (spark.readStream.format("text").option("wholetext", "true").option("maxFilesPerTrigger", max_files)
             .load(folder).select("value", delivery_name().alias("file"),
                                  F.col("_metadata.file_modification_time").alias("landed")))
    names = schema.names
    times = [f.name for f in schema if isinstance(f.dataType, TimestampType)]

    def parse(batches):
        for batch in batches:
            for text, file, landed in zip(*(batch.column(i) for i in range(3))):
                data = text.as_buffer()
                header = next(csv.reader([bytes(data[:1 << 20]).decode(errors="ignore").splitlines()[0]]), [])
                if lacking := [c for c in required if c not in header]:
                    raise ValueError(f"delivery file {file} lacks required columns: {', '.join(lacking)}")
                table = arrow_csv.read_csv(pa.BufferReader(data), convert_options=arrow_csv.ConvertOptions(
                    column_types={c: pa.string() for c in header}, null_values=[""], strings_can_be_null=True,
                    quoted_strings_can_be_null=True))
                rows = len(table)
                filled = {"batch_file": file.as_py(), **{t: landed.as_py().isoformat(sep=" ") for t in times}}
                yield from pa.table({c: table[c] if c in header else pa.array([filled.get(c)] * rows, pa.string())
                                     for c in names}).to_batches()

    text = StructType([StructField(c, StringType()) for c in names])
    return files.mapInArrow(parse, text).select(*[F.col(f.name).cast(f.dataType) for f in schema])


def landed_files(spark: SparkSession, folder: str, schema: StructType,
                 max_files: int = MAX_FILES_PER_TRIGGER, fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files landing in `folder`, oldest file first."""
    if fmt == "csv":
        return landed_csv_files(spark, folder, schema, max_files=max_files)
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .option("latestFirst", "false"))
    return reader.format(fmt).load(folder)


def clean_flight_stream(flights: DataFrame) -> DataFrame:
    """Cleaned flight rows with their batch_file and arrived_at (stateless)."""
    raw = select_raw_columns(flights)
    return C.clean_flights(raw, keep=list(spec.FLIGHT_METADATA))


def feature_stream(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """The 18-column feature table of landed flights, encoded with saved dictionaries.

    The dictionaries are static tables joined to each micro-batch (broadcast when their
    checked size allows it).
    """
    return FT.feature_table(clean_flight_stream(flights), airports, carriers,
                            keep=list(spec.FLIGHT_METADATA))


def departure_score_stream(departures: DataFrame, airports: DataFrame, carriers: DataFrame,
                           bundle: ModelBundle, key: str = "msg_id") -> DataFrame:
    """One prediction per message id: msg_id, received_at, prediction.

    Re-sent messages are copies of the first one, so the stream keeps the first row of
    each id. The de-duplication state is keyed by id and spread over the shuffle
    partitions; it is kept in the checkpoint, so restarts do not re-emit ids. Since a
    re-sent id may arrive at any age, the state has one entry per id ever seen and is
    kept in the disk-backed state store (see `prefer_disk_state`).
    """
    prefer_disk_state(departures.sparkSession)
    raw = select_raw_columns(departures, metadata=spec.DEPARTURE_METADATA)
    clean = C.clean_flights(raw, keep=list(spec.DEPARTURE_METADATA)).dropDuplicates([key])
    table = FT.feature_table(clean, airports, carriers, keep=list(spec.DEPARTURE_METADATA))
    filled = IM.apply_fill(table, bundle.fill_values(), bundle.label, drop_unlabelled=False)
    return MD.score(bundle.model, filled, list(spec.DEPARTURE_METADATA))


def run_available(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Process every file present now into the Parquet sink, then stop.

    Calling it again after more files land continues from the checkpoint.
    """
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def start_continuous(stream: DataFrame, sink: str, checkpoint: str,
                     interval: str = "1 minute") -> StreamingQuery:
    """Keep the stream running, one micro-batch per `interval`."""
    return (stream.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(processingTime=interval).start())
