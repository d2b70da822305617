"""Category dictionaries and lookup encoding.

A dictionary is a small dimension table (code, id). Ids are dense from a start value in
ascending code order (Unicode code point order, which is Spark's binary string order).
They are assigned without a global window: codes are range-partitioned and sorted, each
task numbers its own codes, and per-task offsets (one row per task) are added back. No
step sends all codes through one task or the driver.

Encoding is a left equi-join against the dictionary. The dictionary is broadcast only
when its row count, checked first, is under a bound; otherwise Spark shuffles both
sides, and adaptive execution splits the hot keys (one hub airport can hold a large
share of all flights).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlab import spec

CODE = "code"

# Largest dictionary that is broadcast to every task for encoding.
MAX_BROADCAST_ROWS = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def distinct_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values found in any of `columns`, as one `code` column.

    One scan: each row yields its values, partial aggregation removes repeats per task
    before the shuffle, so only distinct codes per task cross the network.
    """
    values = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(CODE))
    return values.where(F.col(CODE).isNotNull()).distinct()


def airport_roles(clean: DataFrame, origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Every airport code of Origin or Dest with the roles it appears in."""
    pairs = F.array(
        F.struct(F.col(origin).alias(CODE), F.lit(True).alias("as_origin"),
                 F.lit(False).alias("as_dest")),
        F.struct(F.col(dest).alias(CODE), F.lit(False).alias("as_origin"),
                 F.lit(True).alias("as_dest")),
    )
    return (
        clean.select(F.inline(pairs))
        .where(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.bool_or("as_origin").alias("as_origin"), F.bool_or("as_dest").alias("as_dest"))
    )


def code_counts(clean: DataFrame, column: str = spec.CARRIER_COLUMN) -> DataFrame:
    """Each distinct non-null value of `column` with its number of rows."""
    return (
        clean.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(CODE))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def number_rows(df: DataFrame, order: Sequence[str | Column], id_col: str = "id", start: int = 0) -> DataFrame:
    """`df` with its rows numbered from `start`, without gaps, in ascending `order`.

    The numbered rows are checkpointed so that the range partitioning, which is sampled,
    is fixed before offsets are computed from it.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select(
        *df.columns,
        F.shiftright(mid, _ROW_BITS).alias("_task"),
        mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_pos"),
    ).checkpoint()
    per_task = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_task").select(
        *df.columns, (F.col("_off") + F.col("_pos") + F.lit(start)).alias(id_col)
    )


def dense_ids(
    values: DataFrame,
    value: str = CODE,
    id_col: str = "id",
    start: int = 0,
    id_type: str = "int",
) -> DataFrame:
    """Number distinct `value`s densely from `start` in ascending order.

    The input must hold each value once.
    """
    return number_rows(values.select(value), [value], id_col, start).withColumn(id_col, F.col(id_col).cast(id_type))


def build_dictionary(
    df: DataFrame, columns: Sequence[str], value_name: str, id_type: str = "int"
) -> DataFrame:
    """Dictionary (value_name, id) over the non-null values of `columns`, ids from 0."""
    ids = dense_ids(distinct_codes(df, columns), CODE, "id", 0, id_type)
    return ids.select(F.col(CODE).alias(value_name), "id")


def airport_dictionary(clean: DataFrame) -> DataFrame:
    """One id per airport code, shared by origin and destination."""
    return build_dictionary(clean, spec.AIRPORT_COLUMNS, "Origin")


def carrier_dictionary(clean: DataFrame) -> DataFrame:
    """One id per carrier code, in its own id space."""
    return build_dictionary(clean, (spec.CARRIER_COLUMN,), spec.CARRIER_COLUMN)


def tagged_codes(df: DataFrame, groups: dict[str, Sequence[str]]) -> DataFrame:
    """Distinct non-null (dictionary, code) pairs of several dictionaries, from one scan.

    `groups` maps a dictionary name to the columns whose values it numbers.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("dictionary"), F.col(c).alias(CODE))
        for name, cols in groups.items() for c in cols
    ])
    return df.select(F.inline(pairs)).where(F.col(CODE).isNotNull()).distinct()


def learn_dictionaries(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Airport and carrier dictionaries learned together in one pass over `clean`.

    The distinct codes (a small table at any data size) are checkpointed once and both
    dictionaries are numbered from them, so the flights are read once instead of twice.
    """
    codes = tagged_codes(clean, {"airport": spec.AIRPORT_COLUMNS,
                                 "carrier": (spec.CARRIER_COLUMN,)}).checkpoint()

    def numbered(name: str, value_name: str) -> DataFrame:
        ids = dense_ids(codes.where(F.col("dictionary") == name).select(CODE), CODE, "id", 0)
        return ids.select(F.col(CODE).alias(value_name), "id")

    return numbered("airport", "Origin"), numbered("carrier", spec.CARRIER_COLUMN)


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`dim` with a broadcast hint when it has at most `max_rows` rows, else as is."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    suffix: str = spec.ENCODED_SUFFIX,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `<column><suffix>` = dictionary id of the exactly equal code, for each column.

    The row count is unchanged: a null or unknown code gives a null id. The dictionary's
    first column holds codes and its `id` column the ids; it must hold each code once.
    """
    code_col = dictionary.columns[0]
    dim = sized_broadcast(dictionary.select(F.col(code_col).alias("_code"), "id"),
                          max_broadcast_rows)
    out = df
    for c in columns:
        d = dim.select(F.col("_code").alias(f"_code_{c}"), F.col("id").alias(f"{c}{suffix}"))
        out = out.join(d, out[c] == d[f"_code_{c}"], "left").drop(f"_code_{c}")
    return out


def encode_airports(clean: DataFrame, dictionary: DataFrame, **kw) -> DataFrame:
    return encode(clean, dictionary, spec.AIRPORT_COLUMNS, **kw)


def encode_carriers(clean: DataFrame, dictionary: DataFrame, **kw) -> DataFrame:
    return encode(clean, dictionary, (spec.CARRIER_COLUMN,), **kw)


def merge_dictionary(saved: DataFrame, seen_codes: DataFrame, value_name: str) -> DataFrame:
    """Saved (value_name, id) rows plus new codes with ids after the largest saved id.

    Output columns: code, id (bigint), is_new. Saved ids never change; new codes are
    numbered densely in ascending code order.
    """
    saved = saved.select(F.col(value_name).alias(CODE), F.col("id").cast("long").alias("id"))
    start_row = saved.agg(F.max("id").alias("m")).first()
    start = 0 if start_row["m"] is None else int(start_row["m"]) + 1
    new = seen_codes.select(CODE).join(saved.select(CODE), CODE, "left_anti")
    new_ids = dense_ids(new, CODE, "id", start, "long")
    return saved.withColumn("is_new", F.lit(False)).unionByName(
        new_ids.withColumn("is_new", F.lit(True))
    )
