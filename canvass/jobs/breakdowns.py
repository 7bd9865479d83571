"""Runnable breakdown and data-quality reports over ``responses``.

Each ``run_*`` function reads the survey tables of a folder and returns the
report. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import breakdowns, quality
from canvass.sources.tables import read_responses, read_table

SALARY_BY_COUNTRY_AND_EDUCATION_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS education,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT country, education, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY country, education HAVING count(*) >= 10
ORDER BY avg_salary DESC, country, education NULLS LAST
"""

SALARY_BY_MAJOR_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(major, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS major,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT major, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE major IS NOT NULL AND major NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY major HAVING count(*) >= 10
ORDER BY avg_salary DESC, major
"""

SALARY_BY_LANGUAGE_SQL = r"""
WITH rows AS (
  SELECT languages, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND languages IS NOT NULL AND languages NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language,
         CAST(salary AS DECIMAL(38,6)) AS salary
  FROM rows WHERE salary IS NOT NULL AND salary NOT IN ('', 'NA')
)
SELECT language, CAST(count(*) AS BIGINT) AS n, CAST(sum(salary) AS DOUBLE) / count(*) AS avg_salary
FROM items WHERE language <> ''
GROUP BY language HAVING count(*) >= 10
ORDER BY avg_salary DESC, language
"""

SALARY_BY_IDE_SQL = r"""
WITH rows AS (
  SELECT ides, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND ides IS NOT NULL AND ides NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(ides, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ide,
         CAST(salary AS DECIMAL(38,6)) AS salary
  FROM rows WHERE salary IS NOT NULL AND salary NOT IN ('', 'NA')
)
SELECT ide, CAST(count(*) AS BIGINT) AS n, CAST(sum(salary) AS DOUBLE) / count(*) AS avg_salary
FROM items WHERE ide <> ''
GROUP BY ide HAVING count(*) >= 10
ORDER BY avg_salary DESC, ide
"""

TOP_LANGUAGES_BY_COUNTRY_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country, languages
  FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND languages IS NOT NULL AND languages NOT IN ('', 'NA')
), items AS (
  SELECT country,
         regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
  FROM rows WHERE country IS NOT NULL AND country NOT IN ('', 'NA')
), counts AS (
  SELECT country, language, CAST(count(*) AS BIGINT) AS n FROM items WHERE language <> '' GROUP BY country, language
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, language) AS INTEGER) AS place FROM counts
)
SELECT country, language, n, place FROM ranked WHERE place <= 5 ORDER BY country, place
"""

TOP_IDES_AMONG_PROFESSIONALS_SQL = r"""
WITH cells AS (
  SELECT ides FROM responses
  WHERE professional = 'Professional developer' AND ides IS NOT NULL AND ides NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(ides, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ide FROM cells
)
SELECT ide, CAST(count(*) AS BIGINT) AS n FROM items WHERE ide <> ''
GROUP BY ide ORDER BY n DESC, ide LIMIT 10
"""

CS_BACKGROUND_RATIO_BY_COUNTRY_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         major IN ('Computer science or software engineering',
                   'Computer programming or Web development',
                   'Computer engineering or electrical/electronics engineering',
                   'Information technology, networking, or system administration') AS computing
  FROM responses WHERE professional = 'Professional developer'
)
SELECT country, CAST(count(*) AS BIGINT) AS total, CAST(count_if(computing) AS BIGINT) AS matches,
       CAST(count_if(computing) AS DOUBLE) / count(*) AS ratio
FROM rows WHERE country IS NOT NULL AND country NOT IN ('', 'NA')
GROUP BY country
"""

LANGUAGE_SHARE_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, languages FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND languages IS NOT NULL AND languages NOT IN ('', 'NA')
), items AS (
  SELECT rid, regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
  FROM rows
), named AS (
  SELECT DISTINCT rid, language FROM items WHERE language <> ''
)
SELECT language, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT rid) FROM named) AS share
FROM named GROUP BY language
"""

US_SALARY_BY_PARENT_EDUCATION_RANKED_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(parent_education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS parent_education,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT parent_education, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE country = 'United States' AND parent_education IS NOT NULL AND parent_education NOT IN ('', 'NA')
  AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY parent_education HAVING count(*) >= 10
ORDER BY avg_salary DESC, parent_education
"""

SALARY_BY_PROFESSIONAL_STATUS_SQL = r"""
WITH rows AS (
  SELECT professional, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT professional, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE professional IS NOT NULL AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY professional HAVING count(*) >= 10
ORDER BY avg_salary DESC, professional
"""

ANSWER_COMPLETENESS_SQL = r"""
WITH rows AS (
  SELECT * FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
), total AS (
  SELECT CAST(count(*) AS BIGINT) AS n_rows FROM rows
), cells AS (
  UNPIVOT rows ON COLUMNS(*) INTO NAME name VALUE cell
), positioned AS (
  SELECT CASE name WHEN 'respondent' THEN 0 WHEN 'professional' THEN 1 WHEN 'country' THEN 3
                   WHEN 'education' THEN 6 WHEN 'major' THEN 7 WHEN 'languages' THEN 88 WHEN 'ides' THEN 96
                   WHEN 'parent_education' THEN 146 WHEN 'salary' THEN 152
                   ELSE CAST(substr(name, 2) AS INTEGER) END AS pos,
         regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cell
  FROM cells
), answered AS (
  SELECT p.pos, CAST(count(*) AS BIGINT) AS answered
  FROM positioned p JOIN question_catalog q ON p.pos = q.pos
  WHERE p.cell IS NOT NULL AND p.cell <> '' AND p.cell IS DISTINCT FROM q.na_text
  GROUP BY p.pos
)
SELECT q.pos, q.header, q.kind, t.n_rows, coalesce(a.answered, 0) AS answered,
       CASE WHEN t.n_rows = 0 THEN NULL ELSE CAST(coalesce(a.answered, 0) AS DOUBLE) / t.n_rows END AS share
FROM question_catalog q CROSS JOIN total t LEFT JOIN answered a ON a.pos = q.pos
ORDER BY q.pos
"""

RESPONDENTS_BY_COUNTRY_RANKED_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
), counts AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n FROM rows
  WHERE country IS NOT NULL AND country NOT IN ('', 'NA') GROUP BY country
)
SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS place
FROM counts ORDER BY place
"""


DUPLICATE_RESPONDENTS_SQL = r"""
WITH survey AS (
  SELECT * FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT respondent, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT survey) AS BIGINT) AS distinct_rows
FROM survey GROUP BY respondent HAVING count(*) > 1
"""


SALARY_QUARTILES_BY_COUNTRY_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
), used AS (
  SELECT country, CAST(salary AS DOUBLE) AS salary FROM rows
  WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
), ranked AS (
  SELECT country, salary, row_number() OVER (PARTITION BY country ORDER BY salary) AS rk,
         count(*) OVER (PARTITION BY country) AS n
  FROM used
)
SELECT country, CAST(n AS BIGINT) AS n,
       max(CASE WHEN rk = ceil(n * 0.25) THEN salary END) AS q1,
       max(CASE WHEN rk = ceil(n * 0.5) THEN salary END) AS median,
       max(CASE WHEN rk = ceil(n * 0.75) THEN salary END) AS q3
FROM ranked WHERE n >= 10 GROUP BY country, n ORDER BY country
"""


def run_salary_by_country_and_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per country and education pair with at least ten salaries."""
    return breakdowns.salary_by_country_and_education(read_responses(spark, tables_dir))


def run_salary_by_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per undergraduate major with at least ten salaries."""
    return breakdowns.salary_by_major(read_responses(spark, tables_dir))


def run_salary_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per language used, at least ten contributions."""
    return breakdowns.salary_by_language(read_responses(spark, tables_dir))


def run_salary_by_ide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per IDE used, at least ten contributions."""
    return breakdowns.salary_by_ide(read_responses(spark, tables_dir))


def run_top_languages_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most mentioned languages within each country."""
    return breakdowns.top_languages_by_country(read_responses(spark, tables_dir))


def run_top_ides_among_professionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten IDEs mentioned most often by professional developers."""
    return breakdowns.top_ides_among_professionals(read_responses(spark, tables_dir))


def run_cs_background_ratio_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computing-background share of professional developers per country."""
    return breakdowns.cs_background_ratio_by_country(read_responses(spark, tables_dir))


def run_language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of answering respondents naming each language."""
    return breakdowns.language_share(read_responses(spark, tables_dir))


def run_us_salary_by_parent_education_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean United States salary per parents' education level, at least ten salaries."""
    return breakdowns.us_salary_by_parent_education_ranked(read_responses(spark, tables_dir))


def run_salary_by_professional_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per developer status, at least ten salaries."""
    return breakdowns.salary_by_professional_status(read_responses(spark, tables_dir))


def run_answer_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of respondents answering each survey question."""
    return quality.answer_completeness(read_responses(spark, tables_dir), read_table(spark, tables_dir, "question_catalog"))


def run_respondents_by_country_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows per country, largest first, with places."""
    return quality.respondents_by_country_ranked(read_responses(spark, tables_dir))


def run_duplicate_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondent ids on more than one row, for cleaning resubmitted forms."""
    return quality.duplicate_respondents(read_responses(spark, tables_dir))


def run_salary_quartiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact salary quartiles per country with at least ten salaries."""
    return breakdowns.salary_quartiles_by_country(read_responses(spark, tables_dir))
