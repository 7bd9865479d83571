"""Reading the survey tables.

Tables are Parquet datasets named after their content (``responses``,
``export_lines``, ``result_lines``, ``question_catalog``) inside one folder.
Parquet keeps the scan columnar: Spark reads only the answers a job uses and
pushes plain comparisons into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed survey export: 154 text columns in survey position order."""
    return read_table(spark, tables_dir, "responses")
