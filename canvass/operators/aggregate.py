"""Aggregations: conditional counts, shares, frequencies and group means.

All of them are built-in Spark aggregates, so Spark combines partial results
on the map side and only one row per group and task crosses the shuffle. A
hot key that holds a third of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canvass.functions.answers import in_category
from canvass.functions.numbers import exact_total


def count_matching(df: DataFrame, predicate: Column, total: str = "total", matching: str = "matching") -> DataFrame:
    """Count all rows and the rows meeting a condition, in one pass and one row."""
    return df.agg(F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(predicate, F.lit(False))).alias(matching))


def category_share(df: DataFrame, column: str, values: Iterable[str], label: str) -> DataFrame:
    """Matching rows divided by all rows, under a constant label.

    Gives one row ``(metric, ratio)`` when there is at least one row and no
    row at all when the input is empty.
    """
    counts = count_matching(df, in_category(F.col(column), values))
    return counts.where(F.col("total") > 0).select(
        F.lit(label).alias("metric"),
        F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double")).alias("ratio"),
    )


def value_counts(df: DataFrame, column: str, n: str = "n") -> DataFrame:
    """Exact number of rows of every distinct value; null forms one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(n))


def group_mean(df: DataFrame, keys: str | list[str], value: str, with_total: bool = True) -> DataFrame:
    """Count, sum and true mean of a numeric column per group; null values are left out.

    The mean is the total over all rows of the group divided by their number,
    never a mean of partial means. Give the values as exact numbers (see
    ``to_exact_number``) and the total is the same in any row order; it is
    returned as a double.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value)
    total = exact_total(v) if isinstance(df.schema[value].dataType, StructType) else F.sum(v)
    out = df.where(v.isNotNull()).groupBy(*keys).agg(F.count(v).alias("n"), total.alias("_sum"))
    out = out.select(*keys, "n", F.col("_sum").cast("double").alias("total"))
    out = out.withColumn("mean", F.col("total") / F.col("n"))
    return out if with_total else out.drop("total")


def min_group_size(df: DataFrame, count_column: str = "n", minimum: int = 10) -> DataFrame:
    """Keep groups that have at least ``minimum`` values, counted after all row filters."""
    return df.where(F.col(count_column) >= F.lit(minimum))
