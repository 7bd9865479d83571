"""Reports over the raw export files: load checks, header checks and per-wave means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.answers import is_answered, trim_answer
from canvass.layout import RECORD_WIDTH
from canvass.plans.analyses import mean_by
from canvass.plans.quality import answered_cell
from canvass.plans.survey import not_header, salary_answered
from canvass.session import checkpointed
from canvass.sources.export_lines import is_header_line, parse_fields, wave_of


def salary_by_country_per_wave(rows: DataFrame) -> DataFrame:
    """Mean salary per (survey week, trimmed country) of passing export rows.

    ``rows`` carry a ``wave`` column taken from the file path, so a file that
    lands late still counts in the week it belongs to.
    """
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    means = mean_by(rows, {"wave": F.col("wave"), "country": country}, trim_answer("salary"), used)
    return means.orderBy(F.asc("wave"), F.desc("avg_salary"), F.asc("country")).select("wave", "country", "n", "avg_salary")


def quarantine_summary_by_file(checked: DataFrame) -> DataFrame:
    """Per export file and failure reason: failing lines, the first of them, and the file's size.

    One aggregation per (file, reason) covers passing lines too (reason null),
    so the file's total line count comes from the same pass through a window
    over the small aggregated table.
    """
    per_reason = checked.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )
    per_file = Window.partitionBy("file_name")
    return (
        per_reason.withColumn("file_lines", F.sum("lines").over(per_file))
        .where(F.col("reason").isNotNull())
        .select("file_name", "reason", "lines", "first_line_no", "file_lines")
    )


def check_export_headers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per export file: how many header lines it has, whether it starts with one, and whether all match.

    A header line matches when it has exactly as many fields as the layout and
    every field equals the catalog's header text of its position. The catalog's
    headers are one array, joined as a single row, so every line is parsed once.
    """
    headers = catalog.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "header"))), lambda h: h["header"]).alias("expected"))
    parsed = parse_fields(lines).select("file_name", "line_no", "fields", is_header_line().alias("is_header"))
    matches = F.coalesce((F.size("fields") == F.lit(RECORD_WIDTH)) & (F.col("fields") == F.col("expected")), F.lit(False))
    return parsed.join(F.broadcast(headers)).groupBy("file_name").agg(
        F.count_if("is_header").alias("header_lines"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & F.col("is_header")), F.lit(False)).alias("first_is_header"),
        F.bool_and(~F.col("is_header") | matches).alias("headers_match"),
    )


def answer_completeness_by_wave(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per survey week and question, how many lines answer it, and the week's share over all questions.

    Short lines and lines with unreadable salaries count, since they are what
    a broken week shows. Every line has a first field, so the cells at position
    zero count the lines of a week.
    """
    used = parse_fields(lines.where(F.col("line") != "")).where(~is_header_line())
    cells = used.select(wave_of(F.col("file_name")).alias("wave"), F.posexplode("fields").alias("pos", "cell"))
    counts = checkpointed(cells.join(catalog.select("pos", "na_text"), "pos", "left").groupBy("wave", "pos").agg(
        F.count("*").alias("n"), F.count_if(answered_cell(F.col("cell"), F.col("na_text"))).alias("answered")))
    questions = catalog.agg(F.collect_list(F.struct("pos", "header"))).scalar()
    asked = counts.where("pos = 0").select(F.col("wave").alias("_wave"), F.col("n").alias("n_rows"), F.explode(questions).alias("q"))
    same = F.col("_wave").eqNullSafe(F.col("wave")) & (F.col("q.pos") == F.col("pos"))
    answered = F.coalesce("answered", F.lit(0))
    found = asked.join(counts, same, "left").select(
        F.col("_wave").alias("wave"), "q.pos", "q.header", "n_rows", answered.alias("answered"), (answered / F.col("n_rows")).alias("share"))
    week = Window.partitionBy("wave")
    return found.withColumn("wave_share", F.sum("answered").over(week) / F.sum("n_rows").over(week))
