"""Further breakdowns of the survey built from the same three analyses.

Salary per pair of answers, per major, per item of a multi-select answer and
per developer status; top languages within each country; the computing
background per country; and the share of answering respondents naming each
language. All take a parsed survey table and leave out header rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, in_category, is_answered, trim_answer
from canvass.layout import COMPUTING_MAJORS, PROFESSIONAL_DEVELOPER, UNITED_STATES
from canvass.functions.numbers import to_exact_number, to_number
from canvass.operators.order import order_by_key, order_by_value, top_k, top_k_per_group, value_order, with_distributed_total_in_group
from canvass.plans.analyses import means_from_totals, total_by, answer_counts, mean_by
from canvass.plans.survey import not_header, salary_answered
from canvass.session import checkpointed


def salary_by_country_and_education(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary per (trimmed country, trimmed education) pair with at least ``min_count`` salaries.

    Education keeps ``NA``, empty and null as ordinary values.
    """
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    keys = {"country": country, "education": trim_answer("education")}
    means = mean_by(survey, keys, trim_answer("salary"), used, min_count)
    return order_by_value(means, "avg_salary", ["country", "education"])


def salary_by_major(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary per trimmed undergraduate major with at least ``min_count`` salaries."""
    major = trim_answer("major")
    used = not_header() & is_answered(major) & salary_answered()
    means = mean_by(survey, {"major": major}, trim_answer("salary"), used, min_count)
    return order_by_value(means, "avg_salary", "major")


def salary_by_item(survey: DataFrame, column: str, item: str, min_count: int = 10) -> DataFrame:
    """Mean salary per item of a multi-select answer; every mention contributes the row's salary.

    An item repeated in a cell contributes twice. Items need at least
    ``min_count`` contributions.
    """
    used = not_header() & salary_answered()
    salary = F.when(used, to_exact_number("salary")).alias("_value")
    rows = survey.where(used).select(answer_items(F.col(column)).alias("items"), salary)
    mentions = rows.select(F.explode("items").alias(item), "_value")
    means = means_from_totals(total_by(mentions, [item]), [item], min_count)
    return order_by_value(means, "avg_salary", item)


def salary_by_language(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary of respondents per language they use, at least ``min_count`` contributions."""
    return salary_by_item(survey, "languages", "language", min_count)


def salary_by_ide(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary of respondents per IDE they use, at least ``min_count`` contributions."""
    return salary_by_item(survey, "ides", "ide", min_count)


def top_languages_by_country(survey: DataFrame, k: int = 5) -> DataFrame:
    """The k most mentioned languages within each trimmed country, with their place.

    Mention counts are aggregated per (country, language) first, so the
    per-country ranking works on one row per pair; a country holding a large
    share of the rows still yields only one row per language.
    """
    country = trim_answer("country")
    rows = survey.where(not_header() & is_answered(country))
    counts = answer_counts(rows, "languages", "language", {"country": country})
    ranked = top_k_per_group(counts, "country", value_order("n", "language"), k)
    return order_by_key(ranked.select("country", "language", "n", "place"), ["country", "place"])


def top_ides_among_professionals(survey: DataFrame, k: int = 10) -> DataFrame:
    """The k IDEs mentioned most often by professional developers (exact cohort match)."""
    cohort = survey.where(F.col("professional") == F.lit(PROFESSIONAL_DEVELOPER))
    return top_k(answer_counts(cohort, "ides", "ide"), "n", "ide", k)


def cs_background_ratio_by_country(survey: DataFrame) -> DataFrame:
    """Per trimmed country, the share of professional developers with a computing major."""
    country = trim_answer("country")
    cohort = survey.where((F.col("professional") == F.lit(PROFESSIONAL_DEVELOPER)) & is_answered(country))
    counts = cohort.groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(in_category(F.col("major"), COMPUTING_MAJORS)).alias("matches"),
    )
    return counts.select("country", "total", "matches", (F.col("matches") / F.col("total")).alias("ratio"))


def language_share(survey: DataFrame) -> DataFrame:
    """For each language, the share of answering respondents who named it at least once.

    Answering rows have at least one language item. One pass counts both:
    each answering row emits one marker entry and one entry per distinct item,
    so the denominator is an aggregate of the same shuffle. The counts (one
    row per item) are checkpointed, and the denominator reaches the per-item
    rows as a scalar subquery over them rather than a join or a second scan.
    """
    items = F.array_distinct(answer_items(F.col("languages")))
    rows = survey.where(not_header()).select(items.alias("items")).where(F.size("items") > 0)
    entries = F.concat(
        F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("string").alias("language"))),
        F.transform("items", lambda x: F.struct(F.lit(False).alias("marker"), x.alias("language"))),
    )
    counts = (
        rows.select(F.explode(entries).alias("e"))
        .groupBy(F.col("e.marker").alias("marker"), F.col("e.language").alias("language"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    counts = checkpointed(counts)
    answering = counts.where(F.col("marker")).select(F.sum("n_rows")).scalar()
    return counts.where(~F.col("marker")).select("language", "n_rows", (F.col("n_rows") / answering).alias("share"))


def us_salary_by_parent_education_ranked(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean United States salary per trimmed parents' education level, at least ``min_count`` salaries."""
    parents = trim_answer("parent_education")
    used = not_header() & (trim_answer("country") == F.lit(UNITED_STATES)) & is_answered(parents) & salary_answered()
    means = mean_by(survey, {"parent_education": parents}, trim_answer("salary"), used, min_count)
    return order_by_value(means, "avg_salary", "parent_education")


def salary_by_professional_status(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary per raw developer-status answer; ``NA`` and empty are groups, null is left out."""
    used = not_header() & F.col("professional").isNotNull() & salary_answered()
    means = mean_by(survey, {"professional": F.col("professional")}, trim_answer("salary"), used, min_count)
    return order_by_value(means, "avg_salary", "professional")


def salary_quartiles_by_country(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Exact salary quartiles per trimmed country with at least ``min_count`` salaries.

    Nearest rank: with n salaries in ascending order, ``q1``, ``median`` and
    ``q3`` are the salaries at ranks ceil(n/4), ceil(n/2) and ceil(3n/4). Equal
    salaries are counted first, so only one row per country and different salary
    is sorted. Running counts over the sorted partitions give the ranks that
    each salary covers, without collecting a country in one task.
    """
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    rows = survey.where(used).select(country.alias("country"), F.when(used, to_number(trim_answer("salary"))).alias("salary"))
    counts = rows.groupBy("country", "salary").agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_distributed_total_in_group(counts, "country", [F.asc("salary")], "rows", "rank")
    sizes = ranked.groupBy("country").agg(F.max("rank").alias("n")).where(F.col("n") >= F.lit(min_count))
    ranked = ranked.join(sizes, "country")

    def at(share: float) -> Column:
        target = F.ceil(F.col("n") * F.lit(share))
        return F.max(F.when((F.col("rank") >= target) & (F.col("rank") - F.col("rows") < target), F.col("salary")))

    summary = ranked.groupBy("country", "n").agg(at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))
    return summary.select("country", "n", "q1", "median", "q3").orderBy("country")
