"""Runnable examples of each survey operator on ``responses``.

Each ``run_*`` function applies one operator with the parameters the survey
reports use, over the whole table, and returns its rows. They document the
operators' exact row rules and serve as building blocks for ad-hoc reports.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.answers import in_category, is_answered, split_answers, trim_answer
from canvass.functions.numbers import to_exact_number, to_number
from canvass.layout import COMPUTING_MAJORS, HEADER_TEXTS, PROFESSIONAL_DEVELOPER, UNITED_STATES
from canvass.operators.aggregate import category_share, count_matching, group_mean, min_group_size, value_counts
from canvass.operators.order import key_order, top_k_with_place, value_order, with_global_place
from canvass.operators.rows import drop_header_rows, drop_missing, drop_respondent_headers, explode_answers, filter_cohort, select_positions
from canvass.plans.analyses import mean_by
from canvass.plans.survey import not_header, salary_answered
from canvass.sources.tables import read_responses

SELECT_POSITIONS_SQL = "SELECT respondent, country, salary FROM responses"

FILTER_COHORT_SQL = "SELECT respondent, professional, major FROM responses WHERE professional = 'Professional developer'"

DROP_MISSING_SQL = r"""
SELECT respondent, country, salary FROM responses
WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
"""

DROP_HEADER_ROWS_SQL = r"""
SELECT respondent, parent_education, salary FROM responses
WHERE salary IS DISTINCT FROM 'Salary' AND parent_education IS DISTINCT FROM 'HighestEducationParents'
"""

IN_CATEGORY_SQL = r"""
SELECT respondent, major,
       coalesce(major IN ('Computer science or software engineering',
                          'Computer programming or Web development',
                          'Computer engineering or electrical/electronics engineering',
                          'Information technology, networking, or system administration'), false) AS is_computing
FROM responses
"""

TRIM_ANSWER_SQL = r"""
SELECT respondent, country, regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country_trimmed
FROM responses
"""

SPLIT_ANSWERS_SQL = r"""
SELECT respondent,
       CASE WHEN languages IS NULL THEN NULL
            ELSE list_filter(list_transform(string_split(languages, ';'),
                                            lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                             lambda x: x <> '') END AS languages_items
FROM responses
"""

EXPLODE_ANSWERS_SQL = r"""
WITH items AS (
  SELECT respondent,
         regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
  FROM responses WHERE languages IS NOT NULL AND languages NOT IN ('', 'NA')
)
SELECT respondent, language FROM items WHERE language <> ''
"""

TO_NUMBER_SQL = r"""
WITH rows AS (
  SELECT respondent, salary, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT respondent, salary, CASE WHEN t IS NULL OR t IN ('', 'NA') THEN NULL ELSE CAST(t AS DOUBLE) END AS salary_value
FROM rows
"""

COUNT_MATCHING_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(professional = 'Professional developer') AS BIGINT) AS matching
FROM responses
"""

CATEGORY_SHARE_SQL = r"""
SELECT 'US share' AS metric, CAST(count_if(country = 'United States') AS DOUBLE) / count(*) AS ratio
FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
HAVING count(*) > 0
"""

VALUE_COUNTS_SQL = r"""
SELECT country, CAST(count(*) AS BIGINT) AS n FROM responses
WHERE respondent IS DISTINCT FROM 'Respondent' GROUP BY country
"""

GROUP_MEAN_SQL = r"""
WITH rows AS (
  SELECT education, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT education, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) AS total,
       CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS mean
FROM rows WHERE salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY education
"""

MIN_GROUP_SIZE_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT country, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY country HAVING count(*) >= 10
"""

ORDER_BY_VALUE_SQL = r"""
WITH counts AS (
  SELECT regexp_replace(major, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS major, CAST(count(*) AS BIGINT) AS n
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent' GROUP BY 1
)
SELECT major, n, CAST(row_number() OVER (ORDER BY n DESC, major ASC NULLS LAST) AS INTEGER) AS place
FROM counts ORDER BY place
"""

TOP_K_SQL = r"""
WITH counts AS (
  SELECT regexp_replace(education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS education, CAST(count(*) AS BIGINT) AS n
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent' AND education IS NOT NULL GROUP BY 1
)
SELECT education, n, CAST(row_number() OVER (ORDER BY n DESC, education) AS INTEGER) AS place
FROM counts ORDER BY place LIMIT 5
"""

ORDER_BY_KEY_SQL = r"""
WITH counts AS (
  SELECT parent_education, CAST(count(*) AS BIGINT) AS n FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND parent_education IS NOT NULL GROUP BY 1
)
SELECT parent_education, n, CAST(row_number() OVER (ORDER BY parent_education) AS INTEGER) AS place
FROM counts ORDER BY place
"""


def run_select_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 0, 3 and 152 as respondent, country and salary, every row kept."""
    return select_positions(read_responses(spark, tables_dir), {"respondent": 0, "country": 3, "salary": 152})


def run_filter_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Professional developers by exact match, with their respondent id and major."""
    rows = filter_cohort(read_responses(spark, tables_dir), "professional", PROFESSIONAL_DEVELOPER)
    return rows.select("respondent", "professional", "major")


def run_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an untrimmed country and salary that are not null, empty or NA."""
    rows = drop_missing(read_responses(spark, tables_dir), ["country", "salary"])
    return rows.select("respondent", "country", "salary")


def run_drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are not header lines, recognised by the salary and parents' education headers."""
    rows = drop_header_rows(read_responses(spark, tables_dir), HEADER_TEXTS)
    return rows.select("respondent", "parent_education", "salary")


def run_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a flag for a computing major."""
    rows = read_responses(spark, tables_dir)
    return rows.select("respondent", "major", in_category(F.col("major"), COMPUTING_MAJORS).alias("is_computing"))


def run_trim_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's country with and without its padding."""
    rows = read_responses(spark, tables_dir)
    return rows.select("respondent", "country", trim_answer("country").alias("country_trimmed"))


def run_split_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's languages cell as the list of its trimmed items."""
    rows = read_responses(spark, tables_dir)
    return rows.select("respondent", split_answers("languages").alias("languages_items"))


def run_explode_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per language mention of every row, repeats kept."""
    return explode_answers(read_responses(spark, tables_dir), "languages", "language", keep=["respondent"])


def run_to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header row's salary read as a number, missing markers as null."""
    rows = drop_respondent_headers(read_responses(spark, tables_dir))
    return rows.select("respondent", "salary", to_number("salary").alias("salary_value"))


def run_count_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows and the professional developers among them, in one row."""
    rows = read_responses(spark, tables_dir)
    return count_matching(rows, F.col("professional") == F.lit(PROFESSIONAL_DEVELOPER), "total", "matching")


def run_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-header rows whose untrimmed country is United States."""
    rows = drop_respondent_headers(read_responses(spark, tables_dir))
    return category_share(rows, "country", [UNITED_STATES], "US share")


def run_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw country value, null as one group."""
    return value_counts(drop_respondent_headers(read_responses(spark, tables_dir)), "country")


def run_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and mean of salaries per raw education value."""
    rows = read_responses(spark, tables_dir).where(not_header() & salary_answered())
    values = rows.select("education", F.when(salary_answered(), to_exact_number("salary")).alias("salary_value"))
    return group_mean(values, "education", "salary_value")


def run_min_group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per trimmed country, only countries with at least ten salaries."""
    country = trim_answer("country")
    used = not_header() & is_answered(country) & salary_answered()
    means = mean_by(read_responses(spark, tables_dir), {"country": country}, trim_answer("salary"), used)
    return min_group_size(means, "n", 10)


def run_order_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per trimmed major with the place of every major, largest first."""
    rows = drop_respondent_headers(read_responses(spark, tables_dir)).select(trim_answer("major").alias("major"))
    return with_global_place(value_counts(rows, "major"), value_order("n", "major"))


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest trimmed education groups, with their place."""
    rows = drop_respondent_headers(read_responses(spark, tables_dir)).where(F.col("education").isNotNull())
    counts = value_counts(rows.select(trim_answer("education").alias("education")), "education")
    return top_k_with_place(counts, "n", "education", 5)


def run_order_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw parents' education value with its place in byte-wise key order."""
    rows = drop_respondent_headers(read_responses(spark, tables_dir)).where(F.col("parent_education").isNotNull())
    counts = value_counts(rows, "parent_education")
    return with_global_place(counts, key_order("parent_education"))
