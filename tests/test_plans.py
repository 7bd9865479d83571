"""Plan shapes: pruned scans, map-side aggregation, bounded top-k, no Python in the hot path."""

from __future__ import annotations

import pytest

from canvass.plans import breakdowns, survey
from canvass.sources.tables import read_responses


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def responses(spark, data_dir):
    return read_responses(spark, f"{data_dir}/sf0.001")


def test_top_ides_prunes_scan_and_keeps_k_rows_per_task(responses):
    plan = plan_of(survey.top_ides(responses))
    assert "ReadSchema: struct<respondent:string,ides:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 2


def test_ranked_mean_aggregates_partially_and_range_sorts(responses):
    plan = plan_of(survey.salary_by_country_ranked(responses))
    assert "ReadSchema: struct<respondent:string,country:string,salary:string>" in plan
    assert plan.count("HashAggregate") >= 2
    assert "rangepartitioning" in plan


@pytest.mark.parametrize(
    "report",
    [
        survey.cs_background_ratio,
        survey.top_languages,
        survey.us_salary_by_education_ranked,
        survey.salary_by_parent_education,
        breakdowns.salary_by_language,
        breakdowns.top_languages_by_country,
        breakdowns.language_share,
    ],
)
def test_no_python_evaluation_in_reports(responses, report):
    plan = plan_of(report(responses))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cohort_filter_reaches_the_scan(responses):
    plan = plan_of(survey.cs_background_ratio(responses))
    assert "PushedFilters: [IsNotNull(professional), EqualTo(professional,Professional developer)]" in plan
