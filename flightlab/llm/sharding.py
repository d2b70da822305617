"""Shards of nearly equal size that each hold documents with similar metadata.

The documents are points in a space whose dimensions are their metadata. A k-d tree cuts that space: every
node is split along the dimension in which its points spread widest, at the weighted median, so that both sides
hold the bytes that their shards need. Nodes of one level are cut together. A median is found by counting
bytes per range of positions and looking closer at the range that holds it; only one row per node
reaches the driver.

Equal texts are one point, so copies stay together. A text whose copies would fill a good part of
a shard is spread over several points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from flightlab.llm.common import read_table, save_and_reread

SHARDS = 8

# Copies of one text that take more than this share of a shard are spread over several points.
POINT_SHARE = 0.05

# A cut may miss the median by this share of a node's bytes.
TOLERANCE = 0.0005

# A position along a dimension has as many bits for the value as for telling equal values apart. It
# is searched in steps of STEP_BITS.
VALUE_BITS, STEP_BITS = 24, 16


def _place(column: str) -> Column:
    """A text value as a number from 0 to 1: equal values have one place, others are apart."""
    return F.pmod(F.xxhash64(F.lit("place"), column), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _positions(points: DataFrame, spark: SparkSession, levels: list, nodes: list) -> DataFrame:
    """Points with the node that the cuts so far lead them to, and their position along its chosen dimension.

    `levels` holds (node, dimension, low, scale, cut, right) rows per level: points at or beyond `cut` go
    to the node `right`. `nodes` holds (node, dimension, low, scale) of the nodes to be cut next.
    """
    tie = F.shiftright(F.xxhash64("copies", "part"), 64 - VALUE_BITS).bitwiseAND(F.lit((1 << VALUE_BITS) - 1))
    value = ((F.col("at")[F.col("dimension")] - F.col("low")) * F.col("scale")).cast("long")
    position = F.shiftleft(F.least(F.greatest(value, F.lit(0)), F.lit((1 << VALUE_BITS) - 1)), VALUE_BITS) + tie
    schema = "node int, dimension int, low double, scale double"
    out = points.withColumn("node", F.lit(0))
    for cuts in levels:
        table = F.broadcast(spark.createDataFrame(cuts, f"{schema}, cut long, right int"))
        out = out.join(table, "node", "left").select(
            *points.columns, F.when(position >= F.col("cut"), F.col("right")).otherwise(F.col("node")).alias("node"))
    if not nodes:
        return out
    return out.join(F.broadcast(spark.createDataFrame(nodes, schema)), "node").select("node", "weight", position.alias("position"))


def kd_cuts(points: DataFrame, dimensions: int, shards: int) -> list:
    """The cuts of the tree, level by level, as `_positions` reads them.

    `points` has weight, copies and part (which tell points apart) and `at`, their `dimensions` coordinates. A
    node is named by its first shard. Nodes without points are not cut.
    """
    spark = points.sparkSession
    levels: list = []
    open_nodes = {0: shards}
    whole = None
    while open_nodes := {n: k for n, k in open_nodes.items() if k > 1}:
        spread = _positions(points, spark, levels, []).groupBy("node").agg(
            F.sum("weight").alias("weight"),
            *[f(F.col("at")[i]).alias(f"{n}{i}") for i in range(dimensions) for n, f in (("low", F.min), ("high", F.max))])
        spread = {r["node"]: r for r in spread.collect() if r["node"] in open_nodes}
        nodes, goal, total = [], {}, {}
        for n, r in spread.items():
            width = [r[f"high{i}"] - r[f"low{i}"] for i in range(dimensions)]
            whole = whole or width
            widest = max(range(dimensions), key=lambda i: width[i] / whole[i] if whole[i] else 0)
            nodes.append((n, widest, r[f"low{widest}"], (1 << VALUE_BITS) / width[widest] if width[widest] else 0.0))
            total[n], goal[n] = r["weight"], r["weight"] * (open_nodes[n] // 2) / open_nodes[n]
        if not nodes:
            break
        found = _medians(_positions(points, spark, levels, nodes), goal, total)
        levels.append([(*node, found[node[0]], node[0] + open_nodes[node[0]] // 2) for node in nodes])
        open_nodes = {m: k for n in spread for m, k in (
            (n, open_nodes[n] // 2), (n + open_nodes[n] // 2, open_nodes[n] - open_nodes[n] // 2))}
    return levels


def _medians(placed: DataFrame, goal: dict, total: dict) -> dict:
    """For each node the position below which its points weigh about `goal`."""
    spark = placed.sparkSession
    known = {n: (0, 0.0) for n in goal}  # the range that holds the median, and the weight below it
    cut = {}
    for rest in range(2 * VALUE_BITS - STEP_BITS, -1, -STEP_BITS):
        state = spark.createDataFrame([(n, b, float(w), float(goal[n])) for n, (b, w) in known.items()],
                                      "node int, range long, below double, goal double")
        upto = F.col("below") + F.sum("weight").over(Window.partitionBy("node").orderBy("step"))
        steps = (placed.join(F.broadcast(state), "node").where(F.shiftright("position", rest + STEP_BITS) == F.col("range"))
                 .groupBy("node", "below", "goal", F.shiftright("position", rest).alias("step"))
                 .agg(F.sum("weight").alias("weight")).withColumn("upto", upto))
        # The last range up to the goal may fall short of it by a rounding error, so it is kept as well.
        here = steps.groupBy("node").agg(F.coalesce(
            F.min(F.when(F.col("upto") >= F.col("goal"), F.struct("step", "weight", "upto"))),
            F.max(F.struct("step", "weight", "upto"))).alias("s")).select("node", "s.*").collect()
        known = {}
        for n, step, weight, upto in here:
            before = upto - weight
            cut[n] = (step + (upto - goal[n] < goal[n] - before)) << rest
            if weight > TOLERANCE * total[n]:
                known[n] = (step, before)
        if not known:
            break
    return cut


def _number_rows(rows: DataFrame) -> DataFrame:
    """`rows` with `slot`, a number without gaps from 0 within each `shard`.

    Tasks number their own rows of every shard; the saved result fixes these numbers, whatever tasks were
    rerun. Then each task's rows move behind those of the tasks before it.
    """
    schema = StructType(rows.schema.fields + StructType.fromDDL("task int, number long").fields)
    shard = rows.columns.index("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(schema)
        task, next_number = TaskContext.get().partitionId(), {}
        for batch in batches:
            shards = batch.column(shard).to_numpy()
            numbers = np.zeros(len(shards), np.int64)
            for s in np.unique(shards):
                mine = np.flatnonzero(shards == s)
                numbers[mine] = next_number.get(s, 0) + np.arange(len(mine))
                next_number[s] = next_number.get(s, 0) + len(mine)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shards), task, np.int32)),
                                              pa.array(numbers)], schema=wanted)

    numbered = save_and_reread(rows.mapInArrow(run, schema), "numbered-rows")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("task")) - F.col("count")
    starts = numbered.groupBy("shard", "task").count().select("shard", "task", before.alias("start"))
    # One row per task and shard.
    return numbered.join(F.broadcast(starts), ["shard", "task"]).select(
        *rows.columns, (F.col("start") + F.col("number")).alias("slot"))


def shard_documents(docs: DataFrame, dimensions: Sequence[str] = ("source", "lang"), shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Shards have nearly equal bytes (UTF-8 text and a line end) and hold documents that are alike in the text
    columns `dimensions` and in length. Copies of a text share a shard, unless they are too many; their metadata is then that of
    the smallest values among them. A null text is empty, a null value a value of its own. Repeated
    rows are copies of each other; null doc_ids stay null. There may be fewer used shards than
    asked for if there are too few documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    rows = save_and_reread(docs.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"),
        F.monotonically_increasing_id().alias("row"), *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)]), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = max(1.0, POINT_SHARE * total / shards)
    texts = rows.groupBy("copies").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("size").alias("size"),
        *[F.min(f"d{i}").alias(f"d{i}") for i in range(len(dimensions))])
    parts = F.least(F.col("n"), F.ceil(F.col("bytes") / most)).cast("int")
    texts = save_and_reread(texts.select("copies", "bytes", parts.alias("parts"), F.array(
        *[_place(f"d{i}") for i in range(len(dimensions))], F.log2(F.col("size").cast("double"))).alias("at")), "texts")
    points = texts.select("copies", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "at",
                          (F.col("bytes") / F.col("parts")).alias("weight"))
    placed = _positions(points, spark, kd_cuts(points, len(dimensions) + 1, shards), []).select(
        "copies", "part", F.col("node").alias("shard"))
    # At most shards / POINT_SHARE texts are that large.
    spread = F.broadcast(texts.where("parts > 1").select("copies", "parts"))
    part = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"), F.lit(0))
    found = rows.join(spread, "copies", "left").withColumn("part", part).join(placed, ["copies", "part"])
    return _number_rows(found.select("doc_id", "size", "text_crc32", "shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes.

    `law` names what the shards keep even. `grown_shard` is for layouts that can take in another shard without
    moving other rows; this one cannot, so it is null.
    """
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
