"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.common import save_and_reread


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; the smallest node names it.

    `edges` has long columns a and b in any direction; repeats and loops are allowed. Each
    pass links every node's larger neighbours to its smallest one, then every node's
    smaller neighbours, until only stars are left. That takes a number of passes that grows
    with the logarithm of the longest chain, and each pass is a few keyed sums and joins
    whose result is saved.
    """
    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))

    def finish(df: DataFrame) -> tuple[DataFrame, tuple]:
        saved = save_and_reread(df.where("a != b").distinct(), "links")
        return saved, tuple(saved.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = finish(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).withColumn("least", F.least("n", "least"))
        large = (both.where("b > a").join(low, F.col("a") == F.col("n"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = large.where("a != b").distinct()
        small = large.join(smallest(large), F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                              F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*")
        links, new = finish(small)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
