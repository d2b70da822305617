"""Nearest neighbours by inner product, with a forest of random-projection trees.

The trees split the space at planes between two centres of a random sample; every vector
belongs to one leaf of each tree. A query opens leaves of all trees in one shared order:
first those whose planes it would have to cross least far. All vectors of the opened leaves
are then ranked by their exact inner product.

Equal vectors are searched once. Vectors and queries are compared in blocks of bounded
size, and each block returns only its best few per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.llm.common import map_slices, read_table, save_and_reread

TREES = 16
LEAF_ROWS = 16
SAMPLE_ROWS = 8_192  # the planes are fitted on at most so many vectors

# Leaves are opened until they hold this many rows per indexed vector, counting a vector once per tree,
# and at least LEAST_ROWS. Vectors without clusters need that many for nine true neighbours in ten.
SEARCH_SHARE = 1.6
LEAST_ROWS = 40_000

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024


class Forest:
    """Inner nodes of all trees, parents before children, as arrays.

    Inner products favour long vectors. One more coordinate, sqrt(longest ** 2 - length ** 2),
    makes all vectors equally long, and then the nearest by angle has the largest inner product.
    """

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        r = np.random.default_rng(seed)
        self.longest = longest
        x = self.lifted(sample)
        planes, shifts, children = [], [], []
        self.roots, self.leaves = [], 0

        def grow(rows: np.ndarray) -> int:
            """Number of the node, or of the leaf as -1 - leaf."""
            split = self._plane(x, rows, r) if len(rows) > LEAF_ROWS else None
            if split is None:
                self.leaves += 1
                return -self.leaves
            plane, shift = split
            at = len(planes)
            planes.append(plane), shifts.append(shift), children.append([0, 0])
            above = x[rows] @ plane > shift
            children[at] = [grow(rows[~above]), grow(rows[above])]
            return at

        for _ in range(TREES):
            self.roots.append(grow(np.arange(len(x))))
        self.planes = np.array(planes, np.float32).reshape(-1, x.shape[1])
        self.shifts, self.children = np.array(shifts, np.float32), np.array(children, np.int64).reshape(-1, 2)

    @staticmethod
    def _plane(x: np.ndarray, rows: np.ndarray, r: np.random.Generator):
        a, b = x[r.choice(rows, 2, replace=False)].astype(np.float64)
        near = x[rows]
        for _ in range(4):
            side = near @ (a - b) > (a @ a - b @ b) / 2
            if side.all() or not side.any():
                return None
            a, b = near[side].mean(axis=0), near[~side].mean(axis=0)
        plane = (a - b) / max(np.linalg.norm(a - b), 1e-12)
        height = near @ plane
        shift = np.median(height)
        return (plane, shift) if (height > shift).any() else None

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x.astype(np.float64) ** 2).sum(axis=1), 0))
        return np.column_stack([x, rest]).astype(np.float32)

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        above = (self.lifted(x) @ self.planes.T > self.shifts).astype(np.int64)
        out = np.empty((len(x), TREES), np.int32)
        for t, root in enumerate(self.roots):
            node = np.full(len(x), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                node[inner] = self.children[node[inner], above[inner, node[inner]]]
            out[:, t] = -1 - node
        return out

    def open(self, queries: np.ndarray, rows_in_leaf: np.ndarray, budget: float) -> np.ndarray:
        """Which leaves each query opens: a flag per leaf of the forest.

        A leaf's priority is the farthest plane on the way that the query lies beyond. All trees
        share one queue, which is emptied in that order until the leaves hold `budget` rows.
        """
        lifted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        height = lifted @ self.planes.T - self.shifts
        node_cost = np.zeros((len(queries), len(self.planes)), np.float32)
        leaf_cost = np.zeros((len(queries), self.leaves), np.float32)
        for node, pair in enumerate(self.children):
            for above, child in enumerate(pair):
                crossing = height[:, node] if not above else -height[:, node]
                cost = np.maximum(node_cost[:, node], crossing)
                (node_cost if child >= 0 else leaf_cost)[:, child if child >= 0 else -1 - child] = cost
        order = np.argsort(leaf_cost, axis=1, kind="stable")
        held = rows_in_leaf[order]
        opened = np.zeros(leaf_cost.shape, bool)
        np.put_along_axis(opened, order, np.cumsum(held, axis=1) - held < budget, axis=1)
        return opened


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search(keep: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict = {"query": [], "score": [], "vec_id": []}
        if vectors.num_rows and queries.num_rows:
            x = _matrix(vectors.column("vector").combine_chunks()).astype(np.float64)
            leaves = _matrix(vectors.column("leaves").combine_chunks())
            members = vectors.column("members").to_pylist()
            for query, vector, opened in zip(*(queries.column(c).to_pylist() for c in ("query", "vector", "opened"))):
                flags = np.unpackbits(np.frombuffer(opened, np.uint8)).astype(bool)
                found = np.flatnonzero(flags[leaves].any(axis=1))
                scores = x[found] @ np.array(vector, np.float64)
                if len(found) > keep:
                    best = scores >= np.partition(scores, -keep)[-keep]
                    found, scores = found[best], scores[best]
                ranked = sorted((-s, i) for f, s in zip(found.tolist(), scores.tolist()) for i in members[f])[:keep]
                out["query"] += [query] * len(ranked)
                out["score"] += [-s for s, _ in ranked]
                out["vec_id"] += [i for _, i in ranked]
        return pa.table({"query": pa.array(out["query"], pa.int64()), "score": pa.array(out["score"], pa.float64()),
                         "vec_id": pa.array(out["vec_id"], pa.int64())})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors found for each query.

    `vectors` has vec_id and embedding; `is_query` picks the query rows by vec_id, and every other
    row is a candidate. Ties go to the smaller vec_id. Null and zero vectors, those with null
    or non-finite parts, those without the commonest number of dimensions and null ids take
    no part. Repeated rows are one row. Other columns are ignored.
    """
    good = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & good).distinct()
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (sizes["n"] if sizes else 0))
    # Of equal vectors, no query needs more than the first count + 1.
    order = Window.partitionBy("vector").orderBy("vec_id")
    groups = save_and_reread(
        rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
        .withColumn("first", F.col("members")[0]), "vector-groups")
    queries = save_and_reread(
        rows.where(is_query).join(groups.select("vector", "first"), "vector").select("vec_id", "first"), "queries")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    total, longest = groups.agg(F.count("*"), F.max(length)).first()
    sample = groups.select("first", "vector").orderBy(F.xxhash64("first"), "first").limit(SAMPLE_ROWS).toArrow()
    points = _matrix(sample.column("vector").combine_chunks()) if total else np.zeros((0, 1))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(points, longest or 0.0))

    def placing():
        def work(batch: pa.RecordBatch) -> dict:
            return {"members": batch.column(1), "vector": batch.column(0),
                    "leaves": list(forest.value.place(_matrix(batch.column(0))))}
        return work

    placed = save_and_reread(map_slices(groups.select("vector", "members"),
                                        "members array<long>, vector array<double>, leaves array<int>", placing), "placed")
    in_leaf = np.zeros(max(forest.value.leaves, 1), np.int64)
    for leaf, n in placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        in_leaf[leaf] = n
    budget = max(LEAST_ROWS, SEARCH_SHARE * total)

    def opening():
        def work(batch: pa.RecordBatch) -> dict:
            opened = forest.value.open(_matrix(batch.column(1)), in_leaf, budget)
            return {"query": batch.column(0), "vector": batch.column(1),
                    "opened": [row.tobytes() for row in np.packbits(opened, axis=1)]}
        return work

    asked = groups.join(queries.select("first").distinct(), "first").select("first", "vector")
    asked = map_slices(asked, "query long, vector array<double>, opened binary", opening)
    blocks = -(-total // BLOCK_VECTORS) or 1
    parts = -(-queries.select("first").distinct().count() // BLOCK_QUERIES) or 1

    def numbers(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = placed.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks))).withColumn("part", numbers(parts))
    right = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts))).withColumn("block", numbers(blocks))
    keys = [F.col("block").cast("int"), F.col("part").cast("int")]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(_search(count + 1), "query long, score double, vec_id long"))
    best = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("i")))), 1, count + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["i"] != F.col("query_id")), 1, count)
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("first").alias("query")).join(best, "query")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.i").alias("vec_id"), (-F.col("b.s")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vec_id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
