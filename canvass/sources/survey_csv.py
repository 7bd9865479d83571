"""Survey exports as CSV files: a file or folder of comma-separated records, one per line.

Every field is kept as text. An empty field is the empty text, fields that a
short line lacks are null, extra fields are ignored and blank lines are
skipped. Header lines are ordinary rows here; the reports recognise and drop
them by value wherever they appear. Lines are split as in the raw export
files, and files stay splittable, so a large export is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.layout import RECORD_WIDTH, record_columns
from canvass.sources.export_lines import numbered_lines, split_fields
from canvass.sources.tables import table_path


def read_survey_csv(spark: SparkSession, path: str, width: int = RECORD_WIDTH) -> DataFrame:
    """Read survey CSV exports into the positional survey layout, one named text column per field."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.regexp_replace("value", r"\r\z", "").alias("line"))
    fields = lines.where(F.col("line") != "").select(split_fields("line").alias("fields"))
    return fields.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(record_columns(width))])


def read_survey_records(spark: SparkSession, folder: str, width: int = RECORD_WIDTH) -> DataFrame:
    """Records of all CSV files below a folder with their place: (file_name, line_no, answers).

    ``file_name`` is the path below ``folder``, ``line_no`` counts blank lines
    too, and ``answers`` has exactly ``width`` texts.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    lines = numbered_lines(spark, folder, nested=True)
    # Short lines are filled up with nulls. The fields are named once, so each line is split once.
    answers = F.slice(F.concat("fields", F.array_repeat(F.lit(None).cast("string"), width)), 1, width)
    below = F.substring_index(F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))), f"{full}/", -1)
    return lines.where(F.col("line") != "").select(below.alias("file_name"), "line_no", split_fields("line").alias("fields")).select(
        "file_name", "line_no", answers.alias("answers"))


def write_responses_table(spark: SparkSession, csv_path: str, tables_dir: str, mode: str = "errorifexists") -> None:
    """Convert survey CSV exports into the ``responses`` Parquet table of a tables folder.

    The jobs then read the answers they use column by column instead of
    parsing every CSV line again. An existing table is an error unless
    ``mode="overwrite"`` asks to replace it.
    """
    read_survey_csv(spark, csv_path).write.mode(mode).parquet(table_path(tables_dir, "responses"))
