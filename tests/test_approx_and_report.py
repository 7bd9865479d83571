"""Approximate summaries against brute force, the number format job, and the one-scan report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.functions.numbers import double_text
from canvass.jobs import approx, saved, survey
from canvass.plans.analyses import answer_counts
from canvass.plans.approx import approx_top_items
from canvass.plans.survey import not_header
from canvass.sources.tables import read_responses

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("column,item,k,job", [("languages", "language", 20, approx.run_approx_top_languages), ("ides", "ide", 10, approx.run_approx_top_ides)])
def test_approx_top_items_within_bounds(spark, data_dir, scale, column, item, k, job):
    tables = f"{data_dir}/{scale}"
    exact = {r[item]: r.n for r in answer_counts(read_responses(spark, tables).where(not_header()), column, item).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = job(spark, tables).collect()
    assert len(got) <= k
    for row in got:
        assert abs(row.n - exact[row[item]]) <= 0.001 * total
        assert exact[row[item]] >= kth - 0.002 * total
    reported = {row[item] for row in got}
    assert all(x in reported for x, c in exact.items() if c > kth + 0.002 * total)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_median_is_a_group_value_near_the_middle(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    exact = {r.country: sorted(r.values) for r in _salaries_by_country(spark, tables).collect()}
    for row in approx.run_approx_median_salary_by_country(spark, tables).collect():
        values = exact[row.country]
        assert row.n == len(values) and row.n >= 10
        assert row.median_salary in values
        middle = (len(values) + 1) / 2
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_salary]
        assert min(abs(r - middle) for r in ranks) <= max(0.01 * len(values), 1)


def _salaries_by_country(spark, tables):
    from canvass.functions.answers import is_answered, trim_answer
    from canvass.functions.numbers import to_number
    from canvass.plans.survey import salary_answered

    rows = read_responses(spark, tables).where(not_header() & is_answered(trim_answer("country")) & salary_answered())
    return rows.groupBy(trim_answer("country").alias("country")).agg(F.collect_list(to_number("salary")).alias("values"))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_respondents_within_bounds(spark, data_dir, scale):
    from canvass.functions.answers import is_answered, trim_answer

    tables = f"{data_dir}/{scale}"
    rows = read_responses(spark, tables).where(not_header() & is_answered(trim_answer("country")))
    exact = {
        r.country: (r.n_rows, r.distinct)
        for r in rows.groupBy(trim_answer("country").alias("country"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("respondent").alias("distinct"))
        .collect()
    }
    got = approx.run_approx_distinct_respondents_by_country(spark, tables).collect()
    assert {r.country for r in got} == set(exact)
    for row in got:
        n_rows, distinct = exact[row.country]
        assert row.n_rows == n_rows
        assert abs(row.respondents - distinct) <= max(0.05 * distinct, 2)


def test_format_value_job_prints_shortest_exact_text(spark, data_dir):
    rows = saved.run_format_value(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for row in rows:
        assert row.value_text == double_text(row.avg_salary)
        assert float(row.value_text) == row.avg_salary


def test_survey_report_equals_the_seven_reports(spark, data_dir):
    tables = f"{data_dir}/odd"
    combined = survey.run_survey_report(spark, tables).collect()
    for name in ("cs_background_ratio", "top_ides", "salary_by_country_ranked", "us_salary_by_education_ranked", "salary_by_country", "salary_by_parent_education", "top_languages"):
        expected = [(None if r[0] is None else str(r[0]), float(r[1])) for r in getattr(survey, "run_" + name)(spark, tables).collect()]
        assert [(r.key, r.value) for r in combined if r.report == name] == expected


def test_export_survey_report_equals_the_seven_export_reports(spark, data_dir):
    from canvass.jobs import export

    tables = f"{data_dir}/odd"
    combined = export.run_export_survey_report(spark, tables).collect()
    for name in ("cs_background_ratio", "top_ides", "top_languages", "salary_by_country_ranked", "us_salary_by_education_ranked", "salary_by_country", "salary_by_parent_education"):
        expected = [(None if r[0] is None else str(r[0]), float(r[1])) for r in getattr(export, "run_export_" + name)(spark, tables).collect()]
        assert [(r.key, r.value) for r in combined if r.report == name] == expected


def test_approx_top_items_stay_within_bounds_with_more_items_than_counters(spark, monkeypatch):
    monkeypatch.setattr("canvass.plans.approx.TRACKED_ITEMS", 4_000)
    rows = spark.range(60_000).selectExpr("cast(id as string) AS respondent", "concat('item ', id, '; common ', floor(sqrt(id % 100))) AS languages")
    got = {r.language: r.n for r in approx_top_items(rows, "languages", "language", 5).collect()}
    exact = {f"common {i}": 600 * (2 * i + 1) for i in range(10)}
    assert set(got) == {f"common {i}" for i in range(5, 10)} and all(abs(n - exact[x]) <= 120 for x, n in got.items())
