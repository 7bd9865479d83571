"""Approximate summaries for very large exports: top items, medians and distinct counts.

- approx_top_items: the k most mentioned items, from a sketch of frequent items
  that every task builds for its own rows and Spark merges. A sketch keeps a
  fixed number of counters, so its size does not grow with the number of different items.
- approx_median_by: per group, a salary whose rank is within a small
  fraction of the middle rank (Greenwald-Khanna quantile summaries, merged
  across tasks); the value returned always occurs in the group.
- approx_distinct_by: per group, the HyperLogLog++ estimate of distinct ids;
  registers merge across tasks, so repeated ids on different executors count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import is_answered, trim_answer
from canvass.functions.numbers import to_number
from canvass.operators.order import top_k
from canvass.plans.analyses import answer_mentions
from canvass.plans.survey import not_header, salary_answered

# Counters of a sketch of frequent items.
TRACKED_ITEMS = 10_000

# Relative accuracy of the quantile summaries: rank error at most n / 10,000.
MEDIAN_ACCURACY = 10_000

# Relative standard deviation of the distinct-count estimates (about 3% at three deviations).
DISTINCT_RSD = 0.01


def approx_top_items(survey: DataFrame, column: str, item: str, k: int) -> DataFrame:
    """The k most mentioned items of a multi-select answer, ties by item.

    Counts are exact while there are no more different items than counters, and
    else off by at most about 3.5 mentions in ``TRACKED_ITEMS``. More than k
    items are taken from the sketch, so that ties are cut by item.
    """
    mentions = answer_mentions(survey.where(not_header()), column, item)
    found = mentions.agg(F.call_function("approx_top_k", F.col(item), F.lit(10 * k), F.lit(TRACKED_ITEMS)).alias("top"))
    return top_k(found.select(F.inline("top")).select(F.col("item").alias(item), F.col("count").alias("n")), "n", item, k)


def approx_median_by(survey: DataFrame, key: str, key_expr: Column, used: Column, min_count: int = 10) -> DataFrame:
    """Exact salary count and an approximate median salary per group with at least ``min_count`` salaries."""
    value = F.when(used, to_number(trim_answer("salary")))
    rows = survey.where(used).select(key_expr.alias(key), value.alias("salary_value"))
    summary = rows.groupBy(key).agg(
        F.count("salary_value").alias("n"),
        F.percentile_approx("salary_value", 0.5, MEDIAN_ACCURACY).alias("median_salary"),
    )
    return summary.where(F.col("n") >= F.lit(min_count)).orderBy(key)


def approx_median_salary_by_country(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Approximate median salary per trimmed country with at least ``min_count`` salaries."""
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    return approx_median_by(survey, "country", country, used, min_count)


def approx_distinct_by(survey: DataFrame, key: str, key_expr: Column, used: Column, id_column: str) -> DataFrame:
    """Exact row count and estimated number of distinct ids per group."""
    rows = survey.where(used).select(key_expr.alias(key), F.col(id_column).alias("_id"))
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("_id", DISTINCT_RSD).alias("respondents"),
    )


def approx_distinct_respondents_by_country(survey: DataFrame) -> DataFrame:
    """Estimated distinct respondent ids per trimmed country, discounting resubmitted forms."""
    country = trim_answer("country")
    used = not_header() & is_answered(country)
    return approx_distinct_by(survey, "country", country, used, "respondent")
