"""Sorts, limits, top-k and places.

Rankings never funnel data into one task: a global order is a range exchange
and a distributed sort, top-k keeps k rows per task before merging, and a
global 1-based place is numbered per sorted partition and shifted by the row
counts of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import checkpointed


def value_order(value: str, key: str | Sequence[str]) -> list[Column]:
    """Measure descending, then key ascending in code point order with null keys last."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.desc(value)] + [F.asc_nulls_last(k) for k in keys]


def key_order(key: str | Sequence[str]) -> list[Column]:
    """Key ascending in byte-wise (code point) order, null keys first."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.asc_nulls_first(k) for k in keys]


def order_by_value(df: DataFrame, value: str, key: str | Sequence[str]) -> DataFrame:
    """All groups sorted by their measure, largest first, ties by key; nothing is cut."""
    return df.orderBy(*value_order(value, key))


def top_k(df: DataFrame, value: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first k rows of order_by_value; ties are broken by key, so they never extend the list."""
    return order_by_value(df, value, key).limit(k)


def top_k_with_place(df: DataFrame, value: str, key: str | Sequence[str], k: int, name: str = "place") -> DataFrame:
    """top_k with the 1-based place of each row; the numbering sees at most k rows."""
    window = Window.orderBy(*value_order(value, key))
    return top_k(df, value, key, k).withColumn(name, F.row_number().over(window))


def order_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """All groups in byte-wise (code point) key order, null keys first."""
    return df.orderBy(*key_order(key))


def with_global_place(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add the 1-based place of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted, numbered within each sorted
    partition, and shifted by the number of rows in the partitions before. The
    sorted rows are checkpointed so that both uses see the same partitions;
    only one row per partition is broadcast. The result keeps the sorted order.
    """
    ordered = checkpointed(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    starts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return (
        ordered.join(F.broadcast(starts), "_part")
        .withColumn(name, place)
        .drop("_part", "_row", "_first", "_offset")
    )


def with_place_in_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add the 1-based place of every row within its group, for groups of bounded size.

    A window per group: every row of a group is numbered in one task. Use
    :func:`with_distributed_place_in_group` when one group may hold a large
    share of all rows.
    """
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def with_distributed_place_in_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], name: str = "place"
) -> DataFrame:
    """Add the 1-based place (bigint) of every row within its group, spreading large groups over many tasks.

    Rows are range-partitioned and sorted by (group, order), so a large group
    spans several sorted partitions. Rows are numbered within each partition,
    and each (partition, group) piece is shifted by the rows of the same group
    in earlier partitions. The shift table has one row per (partition, group)
    piece, at most the number of partitions plus the number of groups; Spark
    broadcasts it when it is small and joins it by sort-merge otherwise.
    """
    groups = [group] if isinstance(group, str) else list(group)
    ordered = checkpointed(
        df.orderBy(*[F.asc_nulls_first(g) for g in groups], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    pieces = ordered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        F.col("_part").alias("_shift_part"),
        *[F.col(g).alias(f"_shift_{i}") for i, g in enumerate(groups)],
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    condition = F.col("_part") == F.col("_shift_part")
    for i, g in enumerate(groups):
        condition = condition & F.col(g).eqNullSafe(F.col(f"_shift_{i}"))
    place = F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)
    joined = ordered.join(shifts, condition).withColumn(name, place)
    return joined.drop("_part", "_row", "_first", "_offset", "_shift_part", *[f"_shift_{i}" for i in range(len(groups))])


def with_distributed_total_in_group(df: DataFrame, group: str, order: Sequence[Column], amount: str, name: str = "total") -> DataFrame:
    """Add the sum of ``amount`` up to and including every row of its group, spreading large groups over many tasks.

    As in :func:`with_distributed_place_in_group`, each sorted partition sums its own rows and
    is then shifted by what earlier partitions hold of the same group.
    """
    ordered = checkpointed(
        df.orderBy(F.asc_nulls_first(group), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    before = Window.partitionBy("_group").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_piece")).agg(F.sum(amount).alias("_sum"))
    shifts = pieces.select("_group", "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.withColumn("_own", F.sum(amount).over(inside))
    joined = summed.join(shifts, (F.col("_part") == F.col("_piece")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(name, F.col("_own") + F.col("_offset")).drop("_part", "_row", "_own", "_group", "_piece", "_offset")


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, name: str = "place") -> DataFrame:
    """The first k rows of every group in the given order, with their place.

    Spark plans the row-number filter as a group limit, so each task keeps at
    most k rows per group before the shuffle.
    """
    return with_place_in_group(df, group, order, name).where(F.col(name) <= F.lit(k))
