"""Saved results: ``key<TAB>value`` text lines, written and read back.

A result is written as one text file of lines in result order, with no header
and no quoting, replacing the folder's earlier content. Counts print as plain
integers and doubles in their shortest exact form (``50000.0``, ``1.0E7``).
Labels that contain a tab or a line break cannot round-trip this format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from canvass.functions.numbers import format_value
from canvass.session import checkpointed


def value_text(df: DataFrame, value: str) -> Column:
    """The text form of a result value: shortest exact doubles, plain integers."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return format_value(F.col(value))
    return F.col(value).cast("string")


def result_line(df: DataFrame, key: str, value: str) -> Column:
    """The ``key<TAB>value`` text of a result row; a null key is written as empty text."""
    return F.concat(
        F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit("\t"),
        F.coalesce(value_text(df, value), F.lit("")),
    )


def result_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``key<TAB>value`` line per result row, in row order."""
    return df.select(result_line(df, key, value).alias("value"))


def write_result(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write a result as key TAB value lines in one text file, in row order.

    The result is a table of groups, so one file is small; it is written from
    one task after the result has been computed in parallel. An existing
    folder is an error unless ``mode="overwrite"`` asks to replace it.
    """
    result_lines(df, key, value).coalesce(1).write.mode(mode).text(path)


def publish(result: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> DataFrame:
    """Compute a result once, write it as text lines, and return it.

    The result is checkpointed to the shared checkpoint folder, so the write
    and the returned rows read the same computed rows, nothing is left in the
    session's cache (a later run over new data computes afresh), and the rows
    survive lost executors.
    """
    saved = checkpointed(result)
    write_result(saved, path, key, value, mode)
    return saved


def parse_result_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split saved result lines into label and measure.

    Lines without a tab (blank ones included) give no row. The label is the
    text before the first tab, unchanged; the measure is the rest read as a
    double, where ``NaN`` reads as not-a-number.
    """
    text = F.col(line)
    tab = F.instr(text, "\t")
    return (
        lines.where(tab > 0)
        .withColumn("label", F.substring_index(text, "\t", 1))
        .withColumn("measure", F.expr(f"substr(`{line}`, instr(`{line}`, '\\t') + 1)").cast("double"))
    )


def read_result(result_lines_df: DataFrame) -> DataFrame:
    """Saved result lines of earlier runs as (line_id, run_name, label, measure)."""
    return parse_result_lines(result_lines_df).select("line_id", "run_name", "label", "measure")


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of saved result text files as (file, label, measure)."""
    lines = spark.read.text(path).withColumn("file", F.col("_metadata.file_path"))
    return parse_result_lines(lines, "value").select("file", "label", "measure")
