"""Reading survey CSV files that the test writes (made-up answers) and running a report on them."""

from __future__ import annotations

import os

from canvass.layout import RECORD_WIDTH
from canvass.plans import survey
from canvass.sources.survey_csv import read_survey_csv, read_survey_records


def record(values: dict[int, str], width: int = RECORD_WIDTH) -> str:
    cells = ["NA"] * width
    for pos, text in values.items():
        cells[pos] = text
    return ",".join(cells)


def test_csv_export_reads_positions_and_feeds_reports(spark, scratch):
    folder = os.path.join(scratch, "csv-export")
    os.makedirs(folder)
    header = record({0: "Respondent", 3: "Country", 146: "HighestEducationParents", 152: "Salary"})
    rows = [record({0: str(i), 1: "Professional developer", 3: '"Korea, South"', 7: "Computer science or software engineering", 152: " 1000 "}) for i in range(10)]
    rows += [record({0: "99", 3: '"a ""q"", b"', 152: "5e3"})]
    with open(os.path.join(folder, "part-1.csv"), "w") as out:
        out.write("\n".join([header, *rows[:6]]) + "\n")
    with open(os.path.join(folder, "part-2.csv"), "w") as out:
        out.write("\n".join([*rows[6:], "", header, "short,Student,x", record({0: "wide"}, 160)]) + "\n")
    df = read_survey_csv(spark, folder)
    assert len(df.columns) == RECORD_WIDTH
    got = {r.respondent: (r.country, r.salary) for r in df.collect()}
    assert got["3"] == ("Korea, South", " 1000 ")
    assert got["99"] == ('a "q", b', "5e3")
    assert got["wide"] == ("NA", "NA")
    assert df.where("respondent = 'short'").first().salary is None
    assert df.count() == 2 + 11 + 2
    ranked = [tuple(r) for r in survey.salary_by_country_ranked(df).collect()]
    assert ranked == [("Korea, South", 1000.0)]
    assert [tuple(r) for r in survey.cs_background_ratio(df).collect()] == [("CSBG ratio", 1.0)]


def test_csv_export_converts_to_a_responses_table(spark, scratch):
    from canvass.jobs import survey as jobs
    from canvass.sources.survey_csv import write_responses_table

    folder = os.path.join(scratch, "csv-convert")
    os.makedirs(folder)
    rows = [record({0: str(i), 3: "Ularia", 152: str(1000 * (i + 1))}) for i in range(10)]
    with open(os.path.join(folder, "part-1.csv"), "w") as out:
        out.write("\n".join(rows) + "\n")
    tables = os.path.join(scratch, "csv-tables")
    write_responses_table(spark, folder, tables)
    assert [tuple(r) for r in jobs.run_salary_by_country_ranked(spark, tables).collect()] == [("Ularia", 5500.0)]


def test_each_line_is_split_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,x\n")
    plan = read_survey_records(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and ")[lambda" not in plan
