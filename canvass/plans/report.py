"""All seven survey reports from one scan of the survey and one shuffle.

Every row emits tagged contributions ``(report, key, value)`` for each report
it feeds: its IDE and language mentions, its salary under each of the four
mean reports, and its cohort flag for the computing-background share. One
aggregation by (report, key) then produces every report's groups at once, with
map-side partial aggregation, so the survey is read once and each task ships
one partial row per report and key. The aggregated table is small (one row per
group) and the seven reports are finished from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, in_category, is_answered, trim_answer
from canvass.functions.numbers import EXACT_SUM_TYPE, exact_total, to_exact_number
from canvass.layout import COMPUTING_MAJORS, CSBG_LABEL, PROFESSIONAL_DEVELOPER, UNITED_STATES
from canvass.operators.order import key_order, top_k, value_order
from canvass.plans.survey import not_header, salary_answered

REPORTS = (
    "cs_background_ratio",
    "top_ides",
    "top_languages",
    "salary_by_country_ranked",
    "us_salary_by_education_ranked",
    "salary_by_country",
    "salary_by_parent_education",
)


def _entry(report: str, key: Column, value: Column | None = None) -> Column:
    value = F.lit(None).cast(EXACT_SUM_TYPE) if value is None else value
    return F.struct(F.lit(report).alias("report"), key.cast("string").alias("key"), value.alias("value"))


def report_groups(survey: DataFrame) -> DataFrame:
    """One row per (report, key): contributions ``n`` and exact salary ``total``.

    The answers several reports share (the parsed salary, the trimmed
    country, the multi-select items) are computed once per row in a
    projection before the contributions are built from them.
    """
    header_free = not_header()
    no_items = F.array().cast("array<string>")
    prepared = survey.select(
        (F.col("professional") == F.lit(PROFESSIONAL_DEVELOPER)).alias("cohort"),
        F.when(in_category(F.col("major"), COMPUTING_MAJORS), F.lit("match")).otherwise(F.lit("other")).alias("computing"),
        trim_answer("country").alias("country_trimmed"),
        F.col("country"),
        trim_answer("education").alias("education"),
        F.col("parent_education"),
        F.when(header_free & salary_answered(), to_exact_number(trim_answer("salary"))).alias("salary"),
        F.when(header_free, answer_items("ides")).otherwise(no_items).alias("ides"),
        F.when(header_free, answer_items("languages")).otherwise(no_items).alias("languages"),
    )
    salary = F.col("salary")
    country = F.col("country_trimmed")
    singles = F.array(
        F.when(F.col("cohort"), _entry("cs_background_ratio", F.col("computing"))),
        F.when(salary.isNotNull() & is_answered(country), _entry("salary_by_country_ranked", country, salary)),
        F.when(
            salary.isNotNull() & (country == F.lit(UNITED_STATES)),
            _entry("us_salary_by_education_ranked", F.col("education"), salary),
        ),
        F.when(salary.isNotNull(), _entry("salary_by_country", F.col("country"), salary)),
        F.when(
            salary.isNotNull() & is_answered("parent_education"),
            _entry("salary_by_parent_education", F.col("parent_education"), salary),
        ),
    )
    entries = F.concat(
        F.filter(singles, lambda e: e.isNotNull()),
        F.transform("ides", lambda item: _entry("top_ides", item)),
        F.transform("languages", lambda item: _entry("top_languages", item)),
    )
    tagged = prepared.select(F.explode(entries).alias("e")).select("e.report", "e.key", "e.value")
    return tagged.groupBy("report", "key").agg(F.count(F.lit(1)).alias("n"), exact_total(F.col("value")).alias("total"))


def finish(groups: DataFrame, report: str) -> DataFrame:
    """One report's result from the aggregated groups, with the report's own columns and order."""
    rows = groups.where(F.col("report") == F.lit(report))
    mean = (F.col("total").cast("double") / F.col("n")).alias("avg_salary")
    if report == "cs_background_ratio":
        counts = rows.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(F.col("key") == F.lit("match"), F.col("n"))), F.lit(0)).alias("matches"),
        )
        return counts.where(F.col("total") > 0).select(
            F.lit(CSBG_LABEL).alias("metric"), (F.col("matches") / F.col("total")).alias("ratio")
        )
    if report in ("top_ides", "top_languages"):
        item, k = ("ide", 10) if report == "top_ides" else ("language", 20)
        return top_k(rows.select(F.col("key").alias(item), "n"), "n", item, k)
    if report in ("salary_by_country_ranked", "us_salary_by_education_ranked"):
        key = "country" if report == "salary_by_country_ranked" else "education"
        means = rows.where(F.col("n") >= F.lit(10)).select(F.col("key").alias(key), mean)
        return means.orderBy(*value_order("avg_salary", key))
    key = "country" if report == "salary_by_country" else "parent_education"
    return rows.select(F.col("key").alias(key), mean).orderBy(*key_order(key))


def result_columns(report: str) -> tuple[str, str]:
    """The key and value columns a report writes."""
    return {
        "cs_background_ratio": ("metric", "ratio"),
        "top_ides": ("ide", "n"),
        "top_languages": ("language", "n"),
        "salary_by_country_ranked": ("country", "avg_salary"),
        "us_salary_by_education_ranked": ("education", "avg_salary"),
        "salary_by_country": ("country", "avg_salary"),
        "salary_by_parent_education": ("parent_education", "avg_salary"),
    }[report]
