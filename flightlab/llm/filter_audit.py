"""What each quality filter removes, for every order in which the filters can be applied.

A set of n filters that have already run is a state; running one more is an edge to a larger state.
What an edge removes depends only on which filters a document fails, so documents are first reduced to
counts per combination of failed filters. Orders are paths through the states. Counting the paths that
reach a state (forwards) and those that leave it (backwards) tells how many orders use an edge: these
counts weight the Shapley sums, and every single order reads its steps from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.llm.common import among, map_slices, read_table, save_and_reread, utf8

# The filters of the document report; a document fails ...
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 percent distinct words",
    "C": "over 5 percent capital letters A-Z",
    "D": "any of the characters # $ % & * |",
    "E": "text identical to that of a smaller doc_id",
}
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))  # every byte of a UTF-8 character but its first

_COUNTS = ("docs", "good", "toxic")


class FilterStates:
    """The states of n filters, the edges between them and the number of orders through each."""

    def __init__(self, n: int):
        full = 1 << n
        self.n = n
        self.reaching, self.leaving = np.zeros(full, np.int64), np.zeros(full, np.int64)
        self.edge = np.full((full, n), -1)
        self.reaching[0] = self.leaving[full - 1] = 1
        steps = [(s, f) for s in range(full) for f in range(n) if not s >> f & 1]
        for i, (state, f) in enumerate(steps):
            self.edge[state, f] = i
            self.reaching[state | 1 << f] += self.reaching[state]
        for state, f in reversed(steps):
            self.leaving[state] += self.leaving[state | 1 << f]
        self.state, self.filter = (np.array(c, np.int64) for c in zip(*steps))
        self.after = self.state | 1 << self.filter
        failed = np.arange(full)
        # Which combinations of failed filters an edge removes, and which it leaves.
        self.removes = ((failed & self.state[:, None]) == 0) & (failed >> self.filter[:, None] & 1 == 1)
        self.keeps = (failed & self.after[:, None]) == 0

    def shapley(self, removed: np.ndarray) -> np.ndarray:
        """What each filter removes, summed over all orders."""
        return np.bincount(self.filter, self.reaching[self.state] * self.leaving[self.after] * removed,
                           self.n).round().astype(np.int64)

    def order(self, filters: Sequence[int]) -> list[int]:
        """The edges that one order of the filters takes."""
        state, path = 0, []
        for f in filters:
            path.append(self.edge[state, f])
            state |= 1 << f
        return path


def audit_orders(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    `docs` has `part`, `failed` (bit i is set if names[i] fails the document), `good` and `toxic` (booleans;
    null counts as false) and `n`, the number of such documents that the row adds; a negative one takes
    them back. Other columns are ignored. A null part is a part of its own. Without documents there
    are no parts and no rows.
    """
    counts = (docs.groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in _COUNTS[1:]])
        .groupBy("part").agg(*[F.collect_list(c).alias(c) for c in ("failed", *_COUNTS)]))
    schema = StructType.fromDDL(
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = FilterStates(len(names))
        orders = list(permutations(range(len(names))))
        edges = np.array([states.order(o) for o in orders]).ravel()
        by = states.filter[edges]
        labels = np.repeat(["".join(names[f] for f in o) for o in orders], len(names))
        steps = np.tile(np.arange(1, len(names) + 1), len(orders))
        for batch in batches:
            for row in batch.to_pylist():
                count = np.zeros((1 << len(names), len(_COUNTS)), np.int64)
                count[row["failed"]] = np.column_stack([row[c] for c in _COUNTS])
                removed = states.removes @ count
                failing = removed[states.edge[0]][:, 0]  # as the first filter, it removes all that fail it
                only = count[1 << np.arange(len(names)), 0]
                columns = [np.full(len(edges), row["part"], object), labels, steps, (states.keeps @ count[:, 0])[edges],
                           removed[edges, 0], failing[by] - removed[edges, 0], only[by], removed[edges, 1],
                           removed[edges, 2], states.shapley(removed[:, 0])[by]]
                wanted = to_arrow_schema(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, wanted)], schema=wanted)

    return counts.mapInArrow(run, schema)


def _text_failures():
    def failed(text: bytes) -> int:
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        return (len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (
            100 * capitals > 5 * len(text.translate(None, _CONTINUED))) << 2 | (
            len(text.translate(None, _SYMBOLS)) < len(text)) << 3

    def work(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch.column(2))
        return {"doc_id": batch.column(0), "part": batch.column(1), "failed": [failed(t) for t in texts],
                "digest": [xxhash.xxh3_128_digest(t) for t in texts]}
    return work


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by the FILTERS that they fail, as `audit_orders` reads them.

    `docs` has doc_id, text and source, `labels` doc_id, quality and toxic; other columns are ignored. A
    null text is empty, and a null source the part ''. Of equal texts the smallest doc_id passes filter
    E; of rows that repeat that doc_id, one does. A null doc_id counts as larger than any other and has no label.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n)
                                           for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = map_slices(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"),
                      "doc_id long, part string, failed int, digest binary", _text_failures)
    rows = save_and_reread(among(rows, marks, "doc_id", "left"), "failed-filters")
    # Every document is first counted as a copy. The first one of each text is then taken back and counted
    # as passing E, so a text with very many copies costs each task one row, and no join.
    copy = 1 << list(FILTERS).index("E")
    kept = ("part", "failed", "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", *kept)).alias("first")).select("first.*")
    recount = first.select(*kept, F.inline(F.array(F.struct(F.lit(-1).alias("n"), F.lit(copy).alias("add")),
                                                   F.struct(F.lit(1).alias("n"), F.lit(0).alias("add")))))
    return rows.select(*kept, F.lit(1).alias("n"), F.lit(copy).alias("add")).unionByName(recount).withColumn(
        "failed", F.col("failed") + F.col("add"))


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What the five document filters remove from each source, in all 120 orders."""
    return audit_orders(failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")),
                        list(FILTERS))
