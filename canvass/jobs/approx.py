"""Runnable approximate summaries over ``responses``; their results have error bounds, not SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import approx
from canvass.sources.tables import read_responses


def run_approx_top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most mentioned languages."""
    return approx.approx_top_items(read_responses(spark, tables_dir), "languages", "language", 20)


def run_approx_top_ides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most mentioned IDEs."""
    return approx.approx_top_items(read_responses(spark, tables_dir), "ides", "ide", 10)


def run_approx_median_salary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median salary per country with at least ten salaries."""
    return approx.approx_median_salary_by_country(read_responses(spark, tables_dir))


def run_approx_distinct_respondents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct respondents per country."""
    return approx.approx_distinct_respondents_by_country(read_responses(spark, tables_dir))
