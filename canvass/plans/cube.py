"""Mean salary at every level of detail over five questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import trim_answer
from canvass.functions.numbers import to_exact_number
from canvass.layout import NA
from canvass.plans.survey import not_header, salary_answered

QUESTIONS = ("professional", "country", "education", "major", "parent_education")


def salary_cube(survey: DataFrame, min_count: int = 10, questions: tuple[str, ...] = QUESTIONS) -> DataFrame:
    """Count and mean salary for every combination of answers with at least ``min_count`` salaries.

    A group fixes the answers to some of the questions, from none to all; a null leaves the question open. Missing answers are the
    ordinary value ``NA``. Rows are first reduced to one per combination of all answers, and only these go into the
    coarser groups. Exact sums make every mean agree with the reports on one question.
    """
    paid = not_header() & salary_answered()
    answers = [F.coalesce(F.nullif(trim_answer(q), F.lit("")), F.lit(NA)).alias(q) for q in questions]
    rows = survey.where(paid).select(*answers, F.when(paid, to_exact_number("salary")).alias("value"))
    finest = rows.groupBy(*questions).agg(F.count("*").alias("n"), F.sum("value.exact").alias("exact"), F.sum("value.rest").alias("rest"))
    groups = finest.cube(*questions).agg(F.sum("n").alias("n"), F.sum("exact").cast("double").alias("exact"), F.sum("rest").alias("rest"))
    total = F.when(F.col("exact").isNull(), F.col("rest")).otherwise(F.col("exact") + F.coalesce("rest", F.lit(0.0)))
    return groups.where(F.col("n") >= min_count).select(*questions, "n", (total / F.col("n")).alias("avg_salary"))
