"""The three survey analyses, generic over columns.

- cohort_share: the share of a cohort whose answer lies in a set of categories;
- answer_counts / top_answers: mention counts of the items of a multi-select answer;
- mean_by: the mean of a numeric answer per group, with the row filter, the
  minimum group size and the ordering chosen by the caller.

Every step is a built-in DataFrame operation, so Catalyst prunes the scan to
the few answers used, pushes the row filters down, and aggregates partially
on the map side before the one shuffle of each analysis.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items
from canvass.functions.numbers import exact_total, to_exact_number
from canvass.operators.aggregate import category_share, min_group_size
from canvass.operators.order import top_k


def cohort_share(df: DataFrame, cohort: Column | None, column: str, values: Iterable[str], label: str) -> DataFrame:
    """Share of the cohort rows whose answer is one of the values; no row for an empty cohort."""
    rows = df if cohort is None else df.where(cohort)
    return category_share(rows, column, values, label)


def answer_mentions(df: DataFrame, column: str, item: str, keys: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per item mention of a multi-select answer, with optional group keys.

    The keys are computed once per row before the explode, not once per mention.
    """
    keys = dict(keys or {})
    rows = df.select(*[expr.alias(name) for name, expr in keys.items()], answer_items(F.col(column)).alias("_items"))
    return rows.select(*keys.keys(), F.explode("_items").alias(item))


def answer_counts(df: DataFrame, column: str, item: str, keys: Mapping[str, Column] | None = None) -> DataFrame:
    """Mention count ``n`` of every item, per group when keys are given."""
    keys = dict(keys or {})
    mentions = answer_mentions(df, column, item, keys)
    return mentions.groupBy(*keys.keys(), item).agg(F.count(F.lit(1)).alias("n"))


def top_answers(df: DataFrame, column: str, item: str, k: int) -> DataFrame:
    """The k most mentioned items with their counts, ties broken by item."""
    return top_k(answer_counts(df, column, item), "n", item, k)


def salary_totals(df: DataFrame, keys: Mapping[str, Column], value_text: Column, used: Column) -> DataFrame:
    """Per group of the keys: contributing rows ``n`` and their ``total``.

    Only rows meeting ``used`` contribute, and the text is read as a number
    only for those rows, so text in unused rows can never fail the job. The
    sums behind the totals are exact decimals: they merge across tasks, batches and restarts
    in any order and still give the same mean.
    """
    value = F.when(used, to_exact_number(value_text))
    rows = df.where(used).select(*[expr.alias(name) for name, expr in keys.items()], value.alias("_value"))
    return total_by(rows, keys)


def total_by(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Count ``n`` and ``total`` of the parsed numbers in ``_value`` per group of the keys."""
    return rows.groupBy(*keys).agg(F.count("_value").alias("n"), exact_total(F.col("_value")).alias("total"))


def means_from_totals(totals: DataFrame, keys: Iterable[str], min_count: int | None = None) -> DataFrame:
    """Mean ``avg_salary`` of each group from its exact total; groups below ``min_count`` are left out."""
    keys = list(keys)
    mean = F.col("total").cast("double") / F.col("n")
    means = totals.where(F.col("n") > 0).select(*keys, "n", mean.alias("avg_salary"))
    return means if min_count is None else min_group_size(means, "n", min_count)


def mean_by(
    df: DataFrame,
    keys: Mapping[str, Column],
    value_text: Column,
    used: Column,
    min_count: int | None = None,
) -> DataFrame:
    """Count ``n`` and mean ``avg_salary`` of a numeric answer per group of the keys.

    The sum is exact (decimal), so the mean does not depend on partitioning.
    With ``min_count``, groups with fewer contributing rows are left out.
    """
    return means_from_totals(salary_totals(df, keys, value_text, used), keys.keys(), min_count)
