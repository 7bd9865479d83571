"""Runnable reports over all questions of ``responses``, and weights and estimates for missing salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import estimates, exports, questionnaire
from canvass.sources.tables import read_responses, read_table


def run_survey_topline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer to every choice question with its count, share and place."""
    return questionnaire.survey_topline(read_responses(spark, tables_dir), read_table(spark, tables_dir, "question_catalog"))


def run_salary_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the variation in salary each single-choice question explains."""
    return questionnaire.salary_drivers(read_responses(spark, tables_dir), read_table(spark, tables_dir, "question_catalog"))


def run_tools_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages and IDEs that are named together, with their lift."""
    return questionnaire.tools_used_together(read_responses(spark, tables_dir))


def run_survey_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights that make respondents with a salary represent all respondents."""
    return estimates.survey_weights(read_responses(spark, tables_dir))


def run_salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given and the estimated salary of every respondent."""
    return estimates.salary_estimates(read_responses(spark, tables_dir))


def run_answer_completeness_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of answered questions per survey week, from the export files."""
    return exports.answer_completeness_by_wave(
        read_table(spark, tables_dir, "export_lines"), read_table(spark, tables_dir, "question_catalog"))
