"""What was known of each respondent at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.sources.export_lines import check_export_lines, is_header_line, passing_rows, wave_of
from canvass.streaming.latest import ANSWERS


def form_history(lines: DataFrame) -> DataFrame:
    """One row per respondent and period during which the same export line is their newest known form.

    A line is known from the time its file landed. The newest known line is that of the latest survey week; then the landing time, file
    name and line number decide, so a line of an earlier week that lands late gives no period. ``valid_to`` is null for the
    last period. Forms that land together are reduced to the newest before respondents are put in order.
    """
    forms = passing_rows(check_export_lines(lines)).where(~is_header_line() & (F.col("respondent") != ""))
    age = F.struct(wave_of(F.col("file_name")).alias("wave"), "landed_at", "file_name", "line_no")
    landed = forms.groupBy("respondent", "landed_at").agg(F.max(F.struct(age.alias("age"), *ANSWERS)).alias("form"))
    in_order = Window.partitionBy("respondent").orderBy("landed_at")
    known = F.max("form.age").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newest = landed.withColumn("known", known).where(F.col("known").isNull() | (F.col("form.age") > F.col("known")))
    return newest.select(
        "respondent", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"),
        "form.age.wave", "form.age.file_name", "form.age.line_no", *[f"form.{name}" for name in ANSWERS])


def forms_known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The newest form of every respondent as it was known at a moment."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
