"""Runnable jobs over the raw export files (``export_lines``).

Every end-to-end job parses and checks the export lines once and writes them
as a table partitioned by verdict: ``verdict=passed`` holds the parsed rows
(the nine named answers and the line's place, not the long free-text
fields), ``verdict=quarantined`` the failing lines with their reason and raw
text. The report then reads only the passed partition. The written table is
a small projection of the raw lines, so writing it once costs less than
parsing every line a second time, and it cuts the lineage before the
report's shuffle.

The ``*_SQL`` constants state the results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.jobs import survey as survey_jobs
from canvass.plans import exports, survey
from canvass.plans import report as report_plans
from canvass.session import checkpointed, output_path
from canvass.sources.export_lines import check_export_lines, failing_lines, parse_export_lines
from canvass.sources.results import publish
from canvass.sources.tables import read_table

PARSED_EXPORT_LINES_SQL = r"""
WITH raw AS (
  SELECT line_id, file_name, line_no, landed_at, line,
         regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS raw_fields
  FROM export_lines
), parsed AS (
  SELECT line_id, file_name, line_no, landed_at, line,
         list_transform(raw_fields, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                                  THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM raw
)
SELECT line_id, file_name, line_no, landed_at, line, CAST(len(fields) AS INTEGER) AS n_fields, fields,
       fields[1] AS respondent, fields[2] AS professional, fields[4] AS country, fields[7] AS education,
       fields[8] AS major, fields[89] AS languages, fields[97] AS ides, fields[147] AS parent_education,
       fields[153] AS salary,
       CAST(regexp_extract(file_name, 'wave-([0-9]+)', 1) AS INTEGER) AS wave
FROM parsed
"""

CHECKED_EXPORT_LINES_SQL = (
    r"""
WITH p AS ("""
    + PARSED_EXPORT_LINES_SQL
    + r"""), t AS (
  SELECT *, regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_text FROM p
)
SELECT *, CASE WHEN line = '' THEN 'blank'
               WHEN n_fields < 153 THEN 'short'
               WHEN NOT (salary_text IS NULL OR salary_text IN ('', 'NA', 'Salary')
                         OR regexp_full_match(salary_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                    THEN 'bad_salary' END AS reason
FROM t
"""
)

PASSING_EXPORT_ROWS_SQL = "SELECT * FROM (" + CHECKED_EXPORT_LINES_SQL + ") WHERE reason IS NULL"


def _on_passing_rows(report_sql: str) -> str:
    """A survey report's SQL run over the passing export rows instead of ``responses``."""
    return "WITH responses AS (" + PASSING_EXPORT_ROWS_SQL + ") SELECT * FROM (" + report_sql + ")"


PARSE_EXPORT_LINES_SQL = (
    "SELECT line_id, file_name, line_no, n_fields, fields, respondent, professional, country, education, major, "
    "languages, ides, parent_education, salary FROM (" + PARSED_EXPORT_LINES_SQL + ") WHERE line <> ''"
)

VALIDATE_EXPORT_LINES_SQL = (
    "SELECT line_id, file_name, line_no, reason FROM (" + CHECKED_EXPORT_LINES_SQL + ") WHERE reason IS NOT NULL"
)

QUARANTINE_SUMMARY_BY_FILE_SQL = (
    r"""
WITH c AS ("""
    + CHECKED_EXPORT_LINES_SQL
    + r"""), sizes AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS file_lines FROM c GROUP BY file_name
)
SELECT c.file_name, c.reason, CAST(count(*) AS BIGINT) AS lines, min(c.line_no) AS first_line_no, s.file_lines
FROM c JOIN sizes s ON c.file_name = s.file_name
WHERE c.reason IS NOT NULL
GROUP BY c.file_name, c.reason, s.file_lines
"""
)

CHECK_EXPORT_HEADERS_SQL = (
    r"""
WITH p AS ("""
    + PARSED_EXPORT_LINES_SQL
    + r"""), per_file AS (
  SELECT file_name,
         CAST(count_if(respondent IS NOT DISTINCT FROM 'Respondent') AS BIGINT) AS header_lines,
         coalesce(bool_or(line_no = 1 AND respondent IS NOT DISTINCT FROM 'Respondent'), false) AS first_is_header
  FROM p GROUP BY file_name
), expected AS (
  SELECT list(header ORDER BY pos) AS headers FROM question_catalog
), per_header AS (
  SELECT p.file_name, p.fields = e.headers AS ok
  FROM p, expected e WHERE p.respondent IS NOT DISTINCT FROM 'Respondent'
)
SELECT f.file_name, f.header_lines, f.first_is_header, coalesce(bool_and(h.ok), true) AS headers_match
FROM per_file f LEFT JOIN per_header h ON f.file_name = h.file_name
GROUP BY f.file_name, f.header_lines, f.first_is_header
"""
)

SALARY_BY_COUNTRY_PER_WAVE_SQL = (
    r"""
WITH r AS ("""
    + PASSING_EXPORT_ROWS_SQL
    + r"""), t AS (
  SELECT wave, regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary
  FROM r WHERE respondent IS DISTINCT FROM 'Respondent'
)
SELECT wave, country, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_salary
FROM t
WHERE country IS NOT NULL AND country NOT IN ('', 'NA') AND salary IS NOT NULL AND salary NOT IN ('', 'NA')
GROUP BY wave, country ORDER BY wave, avg_salary DESC, country
"""
)

EXPORT_CS_BACKGROUND_RATIO_SQL = _on_passing_rows(survey_jobs.CS_BACKGROUND_RATIO_SQL)
EXPORT_TOP_IDES_SQL = _on_passing_rows(survey_jobs.TOP_IDES_SQL)
EXPORT_TOP_LANGUAGES_SQL = _on_passing_rows(survey_jobs.TOP_LANGUAGES_SQL)
EXPORT_SALARY_BY_COUNTRY_RANKED_SQL = _on_passing_rows(survey_jobs.SALARY_BY_COUNTRY_RANKED_SQL)
EXPORT_US_SALARY_BY_EDUCATION_RANKED_SQL = _on_passing_rows(survey_jobs.US_SALARY_BY_EDUCATION_RANKED_SQL)
EXPORT_SALARY_BY_COUNTRY_SQL = _on_passing_rows(survey_jobs.SALARY_BY_COUNTRY_SQL)
EXPORT_SALARY_BY_PARENT_EDUCATION_SQL = _on_passing_rows(survey_jobs.SALARY_BY_PARENT_EDUCATION_SQL)

# Columns kept in the checked-lines table; the raw line is kept for quarantined lines only.
CHECKED_COLUMNS = [
    "line_id",
    "file_name",
    "line_no",
    "landed_at",
    "wave",
    "n_fields",
    "respondent",
    "professional",
    "country",
    "education",
    "major",
    "languages",
    "ides",
    "parent_education",
    "salary",
    "reason",
]


def write_checked_lines(lines: DataFrame, path: str) -> None:
    """Check export lines in one pass and write them partitioned by verdict (passed, quarantined)."""
    checked = check_export_lines(lines)
    verdict = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    raw = F.when(F.col("reason").isNotNull(), F.col("line"))
    table = checked.select(*CHECKED_COLUMNS, raw.alias("line"), verdict.alias("verdict"))
    table.write.mode("overwrite").partitionBy("verdict").parquet(path)


def load_export(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Check the export lines of a tables folder into ``<job>/checked_lines`` and return that table."""
    path = output_path(spark, job, "checked_lines")
    write_checked_lines(read_table(spark, tables_dir, "export_lines"), path)
    return spark.read.parquet(path)


def run_parse_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty export line parsed into fields and the named survey answers."""
    return parse_export_lines(read_table(spark, tables_dir, "export_lines"))


def run_validate_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot feed the analyses, with the first failing reason of each.

    Writes the checked lines (passed rows and quarantined lines) to
    ``validate_export_lines/checked_lines`` and returns the quarantined ones.
    """
    checked = load_export(spark, tables_dir, "validate_export_lines")
    return failing_lines(checked.where(F.col("verdict") == F.lit("quarantined")))


def run_quarantine_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per file and reason, written next to the quarantine table.

    The checked lines (with the quarantine partition) are written once; the
    summary aggregates every line's verdict per file and reason from them.
    """
    checked = load_export(spark, tables_dir, "quarantine_summary_by_file")
    summary = exports.quarantine_summary_by_file(checked)
    path = output_path(spark, "quarantine_summary_by_file", "summary")
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_check_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-line check of every export file against the question catalog."""
    lines = read_table(spark, tables_dir, "export_lines")
    return exports.check_export_headers(lines, read_table(spark, tables_dir, "question_catalog"))


def run_salary_by_country_per_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per survey week and country, late files counted in their own week."""
    rows = passed(load_export(spark, tables_dir, "salary_by_country_per_wave"))
    return exports.salary_by_country_per_wave(rows)


def passed(checked: DataFrame) -> DataFrame:
    """The parsed rows of the passing lines (a partition-pruned read of the checked table)."""
    return checked.where(F.col("verdict") == F.lit("passed"))


def _export_report(spark: SparkSession, tables_dir: str, job: str, report, key: str, value: str) -> DataFrame:
    rows = passed(load_export(spark, tables_dir, job))
    return publish(report(rows), output_path(spark, job, "result"), key, value, mode="overwrite")


def run_export_cs_background_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSBG ratio from the raw export files."""
    return _export_report(spark, tables_dir, "export_cs_background_ratio", survey.cs_background_ratio, "metric", "ratio")


def run_export_top_ides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most mentioned IDEs from the raw export files."""
    return _export_report(spark, tables_dir, "export_top_ides", survey.top_ides, "ide", "n")


def run_export_top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most mentioned languages from the raw export files."""
    return _export_report(spark, tables_dir, "export_top_languages", survey.top_languages, "language", "n")


def run_export_salary_by_country_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked mean salary per country from the raw export files."""
    return _export_report(
        spark, tables_dir, "export_salary_by_country_ranked", survey.salary_by_country_ranked, "country", "avg_salary"
    )


def run_export_us_salary_by_education_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked mean US salary per education level from the raw export files."""
    return _export_report(
        spark,
        tables_dir,
        "export_us_salary_by_education_ranked",
        survey.us_salary_by_education_ranked,
        "education",
        "avg_salary",
    )


def run_export_salary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per raw country value from the raw export files."""
    return _export_report(spark, tables_dir, "export_salary_by_country", survey.salary_by_country, "country", "avg_salary")


def run_export_salary_by_parent_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per parents' education level from the raw export files."""
    return _export_report(
        spark,
        tables_dir,
        "export_salary_by_parent_education",
        survey.salary_by_parent_education,
        "parent_education",
        "avg_salary",
    )


def run_export_survey_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven reports from the raw export files with one validation pass.

    The checked lines go to ``export_survey_report/checked_lines`` (with the
    quarantine partition); the passing rows feed one aggregation of every
    report's groups, and the seven results are written to
    ``export_survey_report/<report>/``.
    """
    rows = passed(load_export(spark, tables_dir, "export_survey_report"))
    groups = checkpointed(report_plans.report_groups(rows))
    return survey_jobs.publish_reports(spark, groups, "export_survey_report")
