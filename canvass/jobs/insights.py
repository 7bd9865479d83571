"""Runnable reports that judge, merge and compare what the survey says.

``*_SQL`` constants state a job's result in DuckDB SQL over the same tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.jobs.saved import READ_RESULT_SQL
from canvass.plans.changes import result_changes
from canvass.plans.cube import salary_cube
from canvass.plans.intervals import salary_intervals
from canvass.plans.resubmitted import same_person_forms
from canvass.plans.segments import respondent_segments
from canvass.plans.spellings import merge_misspelled_answers
from canvass.sources.results import read_result
from canvass.sources.tables import read_responses, read_table

SALARY_CUBE_SQL = r"""
WITH rows AS (
  SELECT coalesce(nullif(regexp_replace(professional, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'NA') AS professional,
         coalesce(nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'NA') AS country,
         coalesce(nullif(regexp_replace(education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'NA') AS education,
         coalesce(nullif(regexp_replace(major, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'NA') AS major,
         coalesce(nullif(regexp_replace(parent_education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'NA') AS parent_education,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT professional, country, education, major, parent_education, count(*) AS n,
       CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows WHERE salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY CUBE (professional, country, education, major, parent_education) HAVING count(*) >= 10
"""

RESULT_CHANGES_SQL = (
    r"""
WITH r AS ("""
    + READ_RESULT_SQL
    + r"""), runs AS (
  SELECT run_name, max(line_id) AS place FROM r GROUP BY run_name
), latest AS (
  SELECT split_part(run_name, '/', 1) AS analysis, run_name, label, arg_max(measure, line_id) AS measure FROM r GROUP BY run_name, label
), paired AS (
  SELECT run_name, label, measure,
         lag(run_name) OVER (PARTITION BY analysis, label ORDER BY place) AS previous_run,
         lag(measure) OVER (PARTITION BY analysis, label ORDER BY place) AS previous_measure
  FROM latest JOIN runs USING (run_name)
)
SELECT run_name, label, measure, previous_run, previous_measure,
       CASE WHEN previous_measure <> 0 THEN measure / previous_measure - 1 END AS change
FROM paired WHERE previous_run IS NOT NULL
"""
)


def run_salary_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95 % intervals of the mean salaries per country and per United States education level."""
    return salary_intervals(read_responses(spark, tables_dir))


def run_merge_misspelled_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling to use for every country, language and IDE text."""
    return merge_misspelled_answers(read_responses(spark, tables_dir))


def run_same_person_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of respondents whose forms are nearly the same."""
    return same_person_forms(read_responses(spark, tables_dir))


def run_salary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary for every combination of five answers with at least ten salaries."""
    return salary_cube(read_responses(spark, tables_dir))


def run_respondent_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five typical kinds of respondents and how each answers five questions."""
    return respondent_segments(read_responses(spark, tables_dir))


def run_result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every figure of the saved results changed since the run before."""
    return result_changes(read_result(read_table(spark, tables_dir, "result_lines")))
