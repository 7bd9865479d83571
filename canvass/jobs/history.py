"""Runnable job over the history of survey forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.plans.history import form_history
from canvass.sources.tables import read_table


def run_form_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest known form of every respondent for every period, from the export files."""
    return form_history(read_table(spark, tables_dir, "export_lines"))
