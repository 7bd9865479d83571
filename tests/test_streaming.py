"""Streaming reports and the restartable load over export files that the test lands itself.

The export lines are made up for the test: two waves, a late file, a header
line, a blank line, a short line and a line with an unreadable salary.
"""

from __future__ import annotations

import os

import pytest
from canvass.streaming import ingest

WIDTH = 154


def line(respondent, professional="Professional developer", country="Ularia", ides="Vim; Emacs", salary="50000", major="Mathematics"):
    cells = ["NA"] * WIDTH
    cells[0], cells[1], cells[3], cells[7], cells[96], cells[152] = respondent, professional, country, major, ides, salary
    return ",".join(cells)


def export_file(wave, part, landed, texts):
    name = f"exports/wave-{wave:02d}/part-{part:05d}.csv"
    return [(name, n + 1, landed, text) for n, text in enumerate(texts)]


FILES = [
    export_file(1, 0, "2026-01-12 10:00:00", [line("Respondent", "DevStatus", "Country", "EditorsUsed", "Salary")] + [line(str(i), salary=str(40000 + i)) for i in range(12)]),
    export_file(2, 1, "2026-01-19 10:00:00", [line(str(100 + i), country="Sildia", ides="Vim", salary=f"{60000 + i}.5") for i in range(11)] + [""]),
    export_file(3, 2, "2026-01-26 10:00:00", [line("200", salary='"1,000"'), "1,2,3", line("201", country=" Ularia ", major="Computer programming or Web development")]),
    export_file(1, 3, "2026-02-02 10:00:00", [line(str(300 + i), country="Ularia", ides="Atom;Atom", salary="45000") for i in range(5)]),
]


@pytest.fixture
def landing(spark, scratch, request):
    root = os.path.join(scratch, f"landing-{request.node.name}")
    os.makedirs(root)
    return root


def test_ingest_reads_raw_csv_export_files_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "raw-ingest")
    for name, rows in ((f[0][0], f) for f in FILES):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("\n".join(text for _, _, _, text in rows) + "\n")
    work = os.path.join(scratch, "work-raw-ingest")
    table = ingest.ingest_export_files(
        spark, os.path.join(folder, "exports", "*", "*.csv"), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint", text=True
    )
    got = sorted((r.file_name.split("exports/")[-1], r.line_no, r.respondent) for r in table.collect())
    expected = sorted(
        (name, line_no, text.split(",")[0])
        for f in FILES
        for name, line_no, _, text in f
        if text and not text.startswith("Respondent") and text != "1,2,3" and '"1,000"' not in text
    )
    assert [g[0].split("exports/")[-1] for g in got] == [e[0].split("exports/")[-1] for e in expected]
    assert [(g[1], g[2]) for g in got] == [(e[1], e[2]) for e in expected]


def test_latest_form_is_that_of_the_latest_week(spark):
    from canvass.streaming.latest import ANSWERS, latest_forms

    # Made-up forms: (file, line, landing day, country). The first week's file lands last.
    forms = [("exports/wave-02/a.csv", 5, 1, "new"), ("exports/wave-02/a.csv", 4, 1, "older"), ("exports/wave-01/z.csv", 9, 8, "late"), ("odd.csv", 1, 9, "none")]
    rows = [("7", name, line, day, *[country if a == "country" else "" for a in ANSWERS]) for name, line, day, country in forms]
    df = spark.createDataFrame(rows, "respondent string, file_name string, line_no long, landed_at int, " + ", ".join(f"{a} string" for a in ANSWERS))
    found = latest_forms(df).first()
    assert (found.forms, found.wave, found.line_no, found.country) == (4, 2, 5, "new")
