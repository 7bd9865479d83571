"""The seven survey reports on 60 made-up respondents with hand-derived answers.

The rows are invented for this test: nine kinds of respondent, each repeated
``copies`` times, plus two header rows anywhere in the table.
"""

from __future__ import annotations

import pytest

from canvass.plans import survey

COLUMNS = ["respondent", "professional", "country", "education", "major", "languages", "ides", "parent_education", "salary"]

# copies, professional, country, education, major, languages, ides, parent_education, salary
KINDS = [
    (5, "Professional developer", "United States", "Bachelor's degree", "Computer science or software engineering", "Java; Python", "Vim; Eclipse", "High school", "100000"),
    (5, "Professional developer", " United States ", "Bachelor's degree", "Information technology, networking, or system administration", "Python", "Vim", "High school", "80000"),
    (10, "Professional developer", "United States", "NA", "NA", "NA", "NA", "NA", "60000"),
    (9, "Student", "United States", "Master's degree", "Computer science or software engineering", "C; Python", "Emacs", "A doctoral degree", "120000"),
    (1, "Student", "United States", "Master's degree", "NA", "NA", "NA", "A doctoral degree", "NA"),
    (10, "Professional developer", "Germany", "Master's degree", "Mathematics", "Java;Java", "Eclipse", "High school", "5e4"),
    (10, "Professional developer", "India", "Bachelor's degree", "Computer science or software engineering", "C", "Vim", "NA", "50000"),
    (9, "Professional developer", "France", "Bachelor's degree", "Computer programming or Web development", "PHP;", "Atom", "NA", "40000.5"),
    (1, "Professional developer", "NA", "NA", "Computer engineering or electrical/electronics engineering", "NA", "NA", "A doctoral degree", "30000"),
]

HEADER = ("Respondent", "DevStatus", "Country", "EducationLevel", "UndergradMajor", "LanguagesUsed", "EditorsUsed", "HighestEducationParents", "Salary")

EXPECTED = {
    "cs_background_ratio": [("CSBG ratio", 0.6)],
    "top_ides": [("Vim", 20), ("Eclipse", 15), ("Atom", 9), ("Emacs", 9)],
    "top_languages": [("Java", 25), ("C", 19), ("Python", 19), ("PHP", 9)],
    "salary_by_country_ranked": [("United States", 2580000 / 29), ("Germany", 50000.0), ("India", 50000.0)],
    "us_salary_by_education_ranked": [("Bachelor's degree", 90000.0), ("NA", 60000.0)],
    "salary_by_country": [
        (" United States ", 80000.0),
        ("France", 40000.5),
        ("Germany", 50000.0),
        ("India", 50000.0),
        ("NA", 30000.0),
        ("United States", 1090000 / 12),
    ],
    "salary_by_parent_education": [("A doctoral degree", 111000.0), ("High school", 70000.0)],
}


@pytest.fixture(scope="module")
def respondents(spark):
    rows = [HEADER]
    number = 0
    for copies, *answers in KINDS:
        for _ in range(copies):
            number += 1
            rows.append((str(number), *answers))
    rows.insert(31, HEADER)
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).repartition(3)


@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_report_rows_in_order(respondents, report):
    got = [tuple(r) for r in getattr(survey, report)(respondents).collect()]
    assert got == EXPECTED[report]


def test_empty_cohort_gives_no_row(respondents):
    from pyspark.sql import functions as F

    nobody = respondents.where(F.col("professional") == F.lit("nobody"))
    assert survey.cs_background_ratio(nobody).collect() == []
