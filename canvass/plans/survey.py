"""The seven developer-survey reports, as functions of a parsed survey table.

Each takes a DataFrame with the named survey answers (``responses`` or the
parsed rows of the export files) and returns the report. Their row rules
differ on purpose, and each docstring states them:

==================================  ==========  =======  =======  =========  ==========
report                              group       trimmed  NA key   min size   order
==================================  ==========  =======  =======  =========  ==========
salary_by_country_ranked            country     yes      dropped  10         mean desc
us_salary_by_education_ranked       education   yes      kept     10         mean desc
salary_by_country                   country     no       kept     none       key asc
salary_by_parent_education          parents     no       dropped  none       key asc
==================================  ==========  =======  =======  =========  ==========
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import is_answered, trim_answer
from canvass.layout import COMPUTING_MAJORS, CSBG_LABEL, PROFESSIONAL_DEVELOPER, RESPONDENT_HEADER, UNITED_STATES
from canvass.operators.order import order_by_key, order_by_value
from canvass.plans.analyses import cohort_share, mean_by, top_answers


def not_header() -> F.Column:
    """True for every row that is not a header row (respondent id column holding its header)."""
    return ~F.col("respondent").eqNullSafe(F.lit(RESPONDENT_HEADER))


def salary_answered() -> F.Column:
    """True when the trimmed salary is not null, not empty and not the missing marker."""
    return is_answered(trim_answer("salary"))


def cs_background_ratio(survey: DataFrame) -> DataFrame:
    """Share of professional developers whose undergraduate major is a computing subject.

    Cohort: professional exactly ``Professional developer`` (untrimmed, so header
    rows fall outside). Every cohort row counts in the denominator, including
    those whose major is missing. One row ``(CSBG ratio, ratio)``, none for an
    empty cohort.
    """
    cohort = F.col("professional") == F.lit(PROFESSIONAL_DEVELOPER)
    return cohort_share(survey, cohort, "major", COMPUTING_MAJORS, CSBG_LABEL)


def top_ides(survey: DataFrame, k: int = 10) -> DataFrame:
    """The k IDEs mentioned most often, ``(ide, n)``, by n descending then ide."""
    return top_answers(survey.where(not_header()), "ides", "ide", k)


def top_languages(survey: DataFrame, k: int = 20) -> DataFrame:
    """The k languages mentioned most often, ``(language, n)``, by n descending then language."""
    return top_answers(survey.where(not_header()), "languages", "language", k)


def salary_by_country_ranked(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean salary per trimmed country with at least ``min_count`` salaries, highest first.

    Rows need a trimmed country and a trimmed salary that are neither empty
    nor ``NA``; labels are returned as trimmed, commas and underscores kept.
    """
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    means = mean_by(survey, {"country": country}, trim_answer("salary"), used, min_count)
    return order_by_value(means.select("country", "avg_salary"), "avg_salary", "country")


def us_salary_by_education_ranked(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean United States salary per trimmed education level, at least ``min_count`` salaries.

    ``NA``, the empty text and null education are ordinary groups.
    """
    used = not_header() & (trim_answer("country") == F.lit(UNITED_STATES)) & salary_answered()
    means = mean_by(survey, {"education": trim_answer("education")}, trim_answer("salary"), used, min_count)
    return order_by_value(means.select("education", "avg_salary"), "avg_salary", "education")


def salary_by_country(survey: DataFrame) -> DataFrame:
    """True mean salary of every raw country value, untrimmed, with ``NA``, empty and null as groups.

    No minimum group size; ordered by country in code point order, null first.
    """
    used = not_header() & salary_answered()
    means = mean_by(survey, {"country": F.col("country")}, trim_answer("salary"), used)
    return order_by_key(means.select("country", "avg_salary"), "country")


def salary_by_parent_education(survey: DataFrame) -> DataFrame:
    """True mean salary per raw parents' education level over all countries, in key order.

    The level is taken as stored; null, empty and exact ``NA`` are left out.
    """
    used = not_header() & is_answered("parent_education") & salary_answered()
    means = mean_by(survey, {"parent_education": F.col("parent_education")}, trim_answer("salary"), used)
    return order_by_key(means.select("parent_education", "avg_salary"), "parent_education")
