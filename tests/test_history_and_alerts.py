"""Form history and salary alerts, recomputed in plain Python. All forms here that are not from the tables are made up."""

from __future__ import annotations

import csv
import os
import re
import statistics
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canvass.jobs.history import run_form_history
from canvass.plans.history import forms_known_at

from .test_streaming import line

BLANK = "".join(map(chr, range(33)))
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_replays_all_landings(spark, data_dir, scale):
    forms = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/{scale}/export_lines.parquet").to_pylist():
        fields = next(csv.reader([row["line"]]), [])
        if len(fields) >= 153 and fields[0] not in ("", "Respondent"):
            salary = fields[152].strip(BLANK)
            if salary in ("", "NA", "Salary") or NUMBER.fullmatch(salary):
                wave = re.search("wave-([0-9]+)", row["file_name"])
                age = (int(wave[1]) if wave else -1, row["landed_at"], row["file_name"].encode(), row["line_no"])
                forms[fields[0]].append((row["landed_at"], age, [fields[i] for i in (1, 3, 6, 7, 88, 96, 146, 152)]))
    expected = set()
    for respondent, own in forms.items():
        periods = []
        for moment in sorted({landed for landed, _, _ in own}):
            newest = max((age, answers) for landed, age, answers in own if landed <= moment)
            if not periods or periods[-1][1] != newest:
                periods.append((moment, newest))
        for (start, (age, answers)), end in zip(periods, [p[0] for p in periods[1:]] + [None]):
            expected.add((respondent, start, end, age[0] if age[0] >= 0 else None, age[2].decode(), age[3], *answers))
    history = run_form_history(spark, f"{data_dir}/{scale}")
    rows = [tuple(r) for r in history.collect()]
    as_text = history.withColumns({name: F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS") for name in ("valid_from", "valid_to")})
    plain = {tuple(v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else v for v in row) for row in expected}
    found = [tuple(r) for r in as_text.collect()]
    assert len(found) == len(plain) and set(found) == plain
    moment = sorted({r[1] for r in rows})[len({r[1] for r in rows}) // 2]
    known = {r[0]: r[4:6] for r in rows if r[1] <= moment and (r[2] is None or r[2] > moment)}
    assert {r.respondent: (r.file_name, r.line_no) for r in forms_known_at(history, moment).collect()} == known


def plain_alerts(files):
    salaries = defaultdict(list)
    for wave, country, own in files:
        salaries[wave, country] += own
    found = {}
    for (wave, country), own in salaries.items():
        before = [s for (w, c), old in salaries.items() if c == country and w < wave for s in old]
        if len(own) >= 10 and len(before) >= 10:
            error = (statistics.variance(own) / len(own) + statistics.variance(before) / len(before)) ** 0.5
            difference = statistics.fmean(own) - statistics.fmean(before)
            found[wave, country] = (len(own), len(before), difference / error if error else None, abs(difference / error) >= 3 if error else difference != 0)
    return found
