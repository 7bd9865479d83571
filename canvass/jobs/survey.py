"""Runnable survey reports: read ``responses``, compute, write the result, return it.

Each ``run_*`` function takes a session and the folder of survey tables,
writes the result as ``key<TAB>value`` lines into its own folder under the
output root (replacing earlier output), and returns the result DataFrame.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.order import with_distributed_place_in_group
from canvass.plans import report, survey
from canvass.session import checkpointed, output_path
from canvass.sources.results import publish, result_line
from canvass.sources.tables import read_responses

CS_BACKGROUND_RATIO_SQL = r"""
SELECT 'CSBG ratio' AS metric,
       CAST(count_if(major IN ('Computer science or software engineering',
                               'Computer programming or Web development',
                               'Computer engineering or electrical/electronics engineering',
                               'Information technology, networking, or system administration')) AS DOUBLE)
       / count(*) AS ratio
FROM responses
WHERE professional = 'Professional developer'
HAVING count(*) > 0
"""

TOP_IDES_SQL = r"""
WITH cells AS (
  SELECT ides FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND ides IS NOT NULL AND ides NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(ides, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ide FROM cells
)
SELECT ide, CAST(count(*) AS BIGINT) AS n FROM items WHERE ide <> ''
GROUP BY ide ORDER BY n DESC, ide LIMIT 10
"""

TOP_LANGUAGES_SQL = r"""
WITH cells AS (
  SELECT languages FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND languages IS NOT NULL AND languages NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
  FROM cells
)
SELECT language, CAST(count(*) AS BIGINT) AS n FROM items WHERE language <> ''
GROUP BY language ORDER BY n DESC, language LIMIT 20
"""

SALARY_BY_COUNTRY_RANKED_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT country, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY country HAVING count(*) >= 10
ORDER BY avg_salary DESC, country
"""

US_SALARY_BY_EDUCATION_RANKED_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS education,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT education, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE country = 'United States' AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY education HAVING count(*) >= 10
ORDER BY avg_salary DESC, education NULLS LAST
"""

SALARY_BY_COUNTRY_SQL = r"""
WITH rows AS (
  SELECT country, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT country, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows WHERE salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY country ORDER BY country NULLS FIRST
"""

SALARY_BY_PARENT_EDUCATION_SQL = r"""
WITH rows AS (
  SELECT parent_education, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM responses WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT parent_education, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM rows
WHERE parent_education IS NOT NULL AND parent_education NOT IN ('', 'NA')
  AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY parent_education ORDER BY parent_education
"""


def run_cs_background_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSBG ratio of professional developers, written to ``cs_background_ratio/``."""
    result = survey.cs_background_ratio(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "cs_background_ratio"), "metric", "ratio", mode="overwrite")


def run_top_ides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most mentioned IDEs, written to ``top_ides/``."""
    result = survey.top_ides(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "top_ides"), "ide", "n", mode="overwrite")


def run_top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most mentioned languages, written to ``top_languages/``."""
    result = survey.top_languages(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "top_languages"), "language", "n", mode="overwrite")


def run_salary_by_country_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked mean salary per country, written to ``salary_by_country_ranked/``."""
    result = survey.salary_by_country_ranked(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "salary_by_country_ranked"), "country", "avg_salary", mode="overwrite")


def run_us_salary_by_education_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked mean US salary per education level, written to ``us_salary_by_education_ranked/``."""
    result = survey.us_salary_by_education_ranked(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "us_salary_by_education_ranked"), "education", "avg_salary", mode="overwrite")


def run_salary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per raw country value in key order, written to ``salary_by_country/``."""
    result = survey.salary_by_country(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "salary_by_country"), "country", "avg_salary", mode="overwrite")


def run_salary_by_parent_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per parents' education level in key order, written to ``salary_by_parent_education/``."""
    result = survey.salary_by_parent_education(read_responses(spark, tables_dir))
    return publish(result, output_path(spark, "salary_by_parent_education"), "parent_education", "avg_salary", mode="overwrite")


def publish_reports(spark: SparkSession, groups: DataFrame, folder: str) -> DataFrame:
    """Finish the seven reports from aggregated report groups and write them in one job.

    Each report's ``key<TAB>value`` lines go to ``<folder>/report=<report>/``,
    one file per report in result order. Returns every report's rows as
    (report, place, key, value), the value as a double, in report and place
    order. Each report is sorted over all tasks. The finished reports are
    computed once into the shared checkpoint folder and read from there by
    both the write and the returned rows.
    """
    finished = []
    for number, name in enumerate(report.REPORTS):
        key, value = report.result_columns(name)
        rows = report.finish(groups, name)
        finished.append(
            rows.select(
                F.lit(number).alias("_report_no"),
                F.lit(name).alias("report"),
                F.col(key).cast("string").alias("key"),
                F.col(value).cast("double").alias("value"),
                result_line(rows, key, value).alias("line"),
            )
        )
    combined = finished[0]
    for frame in finished[1:]:
        combined = combined.unionByName(frame)
    combined = checkpointed(combined.withColumn("_order", F.monotonically_increasing_id()))
    by_report = combined.repartition("report").sortWithinPartitions("report", "_order")
    by_report.select("report", F.col("line").alias("value")).write.mode("overwrite").partitionBy("report").text(
        output_path(spark, folder)
    )
    placed = with_distributed_place_in_group(combined, "_report_no", [F.asc("_order")])
    return placed.orderBy("_report_no", "place").select("report", F.col("place").cast("int").alias("place"), "key", "value")


def run_survey_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven reports over one scan of ``responses``, each written to ``survey_report/<report>/``.

    The groups of all reports come from one aggregation and are checkpointed;
    the seven results are finished from that small table.
    """
    groups = checkpointed(report.report_groups(read_responses(spark, tables_dir)))
    return publish_reports(spark, groups, "survey_report")
