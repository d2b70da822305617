"""Header CSV deliveries whose files order their columns differently."""

from __future__ import annotations

import csv
import gzip
import os

import pytest

from flightlab import spec
from flightlab.sources.raw import MissingColumnsError, first_lines, read_flight_records
from flightlab.streaming import flights as ST


def _deliver(folder, name, columns, rows):
    """Each value names its column and row, so a shifted column shows."""
    with open(os.path.join(folder, name), "w") as f:
        f.write(",".join(columns) + "\n")
        for r in rows:
            f.write(",".join(f'"{c},{r}"' for c in columns) + "\n")


@pytest.fixture
def deliveries(scratch):
    columns = list(spec.RAW_FLIGHT_COLUMNS)
    _deliver(scratch, "a.csv", columns, [1, 2])
    _deliver(scratch, "b.csv", columns[::-1], [3])
    _deliver(scratch, "c.csv", [c for c in columns if c != "TailNum"][5:] + columns[:5] + ["TailNum"], [4])
    return scratch


def _check(rows):
    assert sorted(r["Origin"] for r in rows) == [f"Origin,{i}" for i in (1, 2, 3, 4)]
    for r in rows:
        number = r["Origin"].split(",")[1]
        assert all(r[c] == f"{c},{number}" for c in spec.RAW_FLIGHT_COLUMNS)


def test_batch_reads_every_file_by_its_own_header(spark, deliveries):
    _check(read_flight_records(spark, deliveries, fmt="csv").collect())
    ids = read_flight_records(spark, deliveries, fmt="csv", with_record_id=True).select("record_id").distinct()
    assert ids.count() == 4


def test_text_comes_back_unchanged_and_empty_fields_are_null(spark, scratch):
    columns = list(spec.RAW_FLIGHT_COLUMNS)
    values = ['a "b" c', "back\\slash", 'end\\', " padded ", "1,2", "NA", '"', "\\\"", "#x"]
    folder = os.path.join(scratch, "batch_file=in%2F2023+1%2Fa.csv")
    os.mkdir(folder)
    with open(os.path.join(folder, "part.csv"), "w", newline="") as f:
        rows = csv.writer(f)
        rows.writerow(columns)
        rows.writerow(values + ["x"] * (len(columns) - len(values)))
        f.write('"",' + "," * (len(columns) - 2) + "y\n")
    want = sorted([("in/2023+1/a.csv", *values, *["x"] * (len(columns) - len(values))),
                   ("in/2023+1/a.csv", *[None] * (len(columns) - 1), "y")], key=str)
    batch = read_flight_records(spark, scratch, fmt="csv")
    assert sorted(map(tuple, batch.collect()), key=str) == want
    stream = ST.landed_files(spark, scratch, ST.FLIGHT_FILE_SCHEMA, fmt="csv")
    ST.run_available(stream, f"{scratch}-s/rows", f"{scratch}-s/checkpoint")
    streamed = spark.read.parquet(f"{scratch}-s/rows").select(*batch.columns)
    assert sorted(map(tuple, streamed.collect()), key=str) == want


def test_headers_are_found_without_reading_the_data(spark, scratch):
    header = ",".join(spec.RAW_FLIGHT_COLUMNS)
    for name, opened in (("a.csv", open), ("b.csv.gz", gzip.open)):
        with opened(os.path.join(scratch, name), "wt") as f:
            f.write("\n" + header + "\n" + "x,y\n" * 2_000_000)
    open(os.path.join(scratch, "empty.csv"), "w").close()

    def read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = read()
    (line, files), = first_lines(spark, scratch).items()
    assert line == header and [os.path.basename(f) for f in files] == ["a.csv", "b.csv.gz"]
    assert read() - before < 200_000


def test_one_file_without_a_required_column_fails_the_load(spark, deliveries):
    _deliver(deliveries, "d.csv", [c for c in spec.RAW_FLIGHT_COLUMNS if c != "Origin"], [5])
    with pytest.raises(MissingColumnsError, match="d.csv lacks required columns: Origin"):
        read_flight_records(spark, deliveries, fmt="csv")


def test_batch_fails_without_a_required_column(spark, scratch):
    _deliver(scratch, "a.csv", [c for c in spec.RAW_FLIGHT_COLUMNS if c != "Origin"], [1])
    with pytest.raises(MissingColumnsError):
        read_flight_records(spark, scratch, fmt="csv")


def test_stream_reads_by_name_and_adds_delivery_metadata(spark, deliveries, scratch):
    out = scratch + "-stream"
    stream = ST.landed_files(spark, deliveries, ST.FLIGHT_FILE_SCHEMA, fmt="csv")
    ST.run_available(stream, f"{out}/rows", f"{out}/checkpoint")
    rows = spark.read.parquet(f"{out}/rows").collect()
    _check(rows)
    assert all(r["batch_file"].endswith(".csv") and r["arrived_at"] is not None for r in rows)


def test_stream_fails_without_a_required_column(spark, scratch):
    _deliver(scratch, "a.csv", [c for c in spec.RAW_FLIGHT_COLUMNS if c != "Dest"], [1])
    out = scratch + "-stream"
    with pytest.raises(Exception, match="lacks required columns: Dest"):
        ST.run_available(ST.landed_files(spark, scratch, ST.FLIGHT_FILE_SCHEMA, fmt="csv"), f"{out}/rows", f"{out}/c")
