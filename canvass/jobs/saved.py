"""Runnable jobs over saved results (``result_lines``) and the result text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.numbers import format_value
from canvass.operators.order import with_global_place
from canvass.plans import saved, survey
from canvass.session import checkpointed, output_path
from canvass.sources.results import read_result, write_result
from canvass.sources.tables import read_responses, read_table

READ_RESULT_SQL = r"""
SELECT line_id, run_name, split_part(line, chr(9), 1) AS label,
       CAST(substr(line, strpos(line, chr(9)) + 1) AS DOUBLE) AS measure
FROM result_lines WHERE strpos(line, chr(9)) > 0
"""

RANK_SAVED_RESULTS_SQL = (
    r"""
WITH r AS ("""
    + READ_RESULT_SQL
    + r"""), latest AS (
  SELECT run_name, label, arg_max(measure, line_id) AS measure FROM r GROUP BY run_name, label
)
SELECT run_name, label, measure,
       CAST(row_number() OVER (PARTITION BY run_name ORDER BY isnan(measure), measure DESC, label) AS INTEGER) AS place
FROM latest ORDER BY run_name, place
"""
)

WRITE_RESULT_SQL = r"""
WITH cells AS (
  SELECT languages FROM responses
  WHERE respondent IS DISTINCT FROM 'Respondent' AND languages IS NOT NULL AND languages NOT IN ('', 'NA')
), items AS (
  SELECT regexp_replace(unnest(string_split(languages, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
  FROM cells
), top AS (
  SELECT language, CAST(count(*) AS BIGINT) AS n FROM items WHERE language <> ''
  GROUP BY language ORDER BY n DESC, language LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, language) AS INTEGER) AS place, language || chr(9) || CAST(n AS VARCHAR) AS line
FROM top ORDER BY place
"""


def run_read_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved key and value lines of earlier runs as (line_id, run_name, label, measure)."""
    return read_result(read_table(spark, tables_dir, "result_lines"))


def run_rank_saved_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earlier run re-ranked by value, each run's ranking written as text lines.

    Rankings go to ``rank_saved_results/kind=<kind>/run=<run>/`` in rank order.
    A run with very many labels is spread over several tasks and files, whose
    names sort in rank order.
    """
    ranked = checkpointed(saved.rank_saved_results(read_result(read_table(spark, tables_dir, "result_lines"))))
    lines = saved.ranked_run_lines(ranked).repartitionByRange("kind", "run", "place").sortWithinPartitions("kind", "run", "place")
    lines.drop("place").write.mode("overwrite").partitionBy("kind", "run").text(output_path(spark, "rank_saved_results"))
    return ranked.orderBy("run_name", "place")


def run_write_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the top languages as text lines into ``write_result/`` and return the lines with their number."""
    path = output_path(spark, "write_result")
    write_result(survey.top_languages(read_responses(spark, tables_dir)), path, "language", "n", mode="overwrite")
    lines = spark.read.text(path).withColumn("_order", F.monotonically_increasing_id())
    numbered = with_global_place(lines, [F.asc("_order")])
    return numbered.select("place", F.col("value").alias("line"))


def run_format_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked mean salary per country with each mean printed in the saved-result number format."""
    result = survey.salary_by_country_ranked(read_responses(spark, tables_dir))
    return result.select("country", "avg_salary", format_value("avg_salary").alias("value_text"))
