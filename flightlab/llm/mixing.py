"""Mix document sources to target shares.

Every source gets a token target. A target above the source's size is met by complete
epochs first; what is left is a weighted sample without replacement (Efraimidis and
Spirakis): each document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until the budget is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.llm.common import WORD_PATTERN, read_table, save_and_reread

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

# Quality weights from 0.05 to 1 spread keys very differently; see mix_sources.
WEIGHT_LADDER = (1.0, 0.5, 0.2, 0.1, 0.05)

# Documents of a source whose keys are sorted together; larger sources get more key ranges.
ROWS_PER_RANGE = 20_000


def quality_weight(text: Column) -> Column:
    """0.05 to 1: the squared share of characters that are letters or white space.

    Symbol-ridden text is drawn less often, but never excluded.
    """
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s.,]+", ""))
    return F.greatest(F.lit(0.05), F.pow(kept / F.greatest(F.length(text), F.lit(1)), 2))


def source_targets(sizes: DataFrame, weights: tuple, max_epochs: int) -> DataFrame:
    """Target tokens per source, from (source, source_size).

    Sources in code-point order, null last, weigh `weights` in turn. Targets share the total
    size by weight, but none exceeds max_epochs times its source; the excess is shared
    among the others by weight until all fit. A few rows per source; the running sums
    below order them by how soon a source meets its cap.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("place", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size")))
    # Raise one common level: source i gets min(cap, level * weight). Sources meet their caps
    # in the order of cap / weight, so the level follows from sums over that order.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighed.withColumn("level", level)
            .withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
            # The first source that stays below its cap fixes the level for all after it.
            .withColumn("level", F.min(F.when(F.col("fits"), F.struct(
                (F.col("cap") / F.col("weight")).alias("at"), "place", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def mix_sources(docs: DataFrame, size: Column, quality: Column,
                weights: tuple = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 17, row: str | None = None) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, size, source_size, target, epochs (whole copies) and part (further
    tokens of one more copy: the full size for sampled documents, less for the one
    document per source that the budget ends in). The draw depends on doc_id and seed alone, so
    reruns agree. Null sources are one source; null and empty texts have size 0 and are
    taken 0 times over; repeated rows with one doc_id draw the same key and are told apart
    by nothing, so each may be taken. A column named by `row` is returned too; others are ignored.

    No source is sorted in one task: keys fall into ranges, only range totals are summed
    in order, and documents are sorted only within the one range where the budget ends.
    """
    uniform = ((F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5))
               / F.lit(float(1 << 52)))
    carried = [row] if row else []
    slim = save_and_reread(
        docs.select(*carried, "doc_id", "source", size.cast("long").alias("size"), (-F.log(uniform) / quality).alias("key")),
        "mix-sizes")
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # Sources are few next to documents, and Spark broadcasts this side only if it is small.
    plan = (source_targets(totals.select("source", "source_size"), weights, max_epochs)
            .join(totals.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("source").alias("s"), "source_size", "target",
                    F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).alias("epochs"),
                    F.ceil(F.col("docs") / ROWS_PER_RANGE).alias("ranges"))
            .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    plan = save_and_reread(plan, "mix-plan")
    # 1 - exp(-w * key) spreads the keys of documents of weight w evenly from 0 to 1. The mean over a
    # ladder of weights keeps every range within a few times its share, whatever the mix of weights.
    spread = sum(1 - F.exp(-F.col("key") * w) for w in WEIGHT_LADDER) / len(WEIGHT_LADDER)
    keyed = (slim.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("range", F.floor(spread * F.col("ranges"))))
    sums = keyed.groupBy("source", "range", "budget").agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("source").orderBy("range")
    ends = (sums.withColumn("before", F.sum("range_size").over(upto) - F.col("range_size"))
            .where((F.col("before") < F.col("budget")) & (F.col("before") + F.col("range_size") >= F.col("budget")))
            .select(F.col("source").alias("s"), F.col("range").alias("last"), "before"))
    placed = keyed.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    whole = placed.where(F.col("last").isNull() | (F.col("range") != F.col("last"))).withColumn(
        "part", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(F.lit(0)))
    inside = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where(F.col("range") == F.col("last")).withColumn(
        "part", F.greatest(F.lit(0), F.least(
            F.col("size"),
            F.col("budget") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    columns = [*carried, "doc_id", "size", "source_size", "target", F.col("epochs").cast("long"), F.col("part").cast("long")]
    return whole.select(*columns).unionByName(edge.select(*columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to source weights 5, 2, 1 in turn; `taken` counts words."""
    text = F.coalesce("text", F.lit(""))
    mix = mix_sources(read_table(spark, folder, "documents"),
                      F.regexp_count(text, F.lit(WORD_PATTERN)), quality_weight(text))
    return mix.withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
