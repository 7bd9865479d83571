"""Reports over all questions, weights and estimates, recomputed row by row in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from canvass.jobs import questionnaire as jobs
from canvass.plans.estimates import salary_estimates, survey_weights

BLANK = "".join(map(chr, range(33)))


def trimmed(cell):
    return (cell or "").strip(BLANK)


def items(cell):
    return {t for piece in (cell or "").split(";") if (t := trimmed(piece))} if cell not in (None, "", "NA") else set()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    table = pq.read_table(f"{folder}/responses.parquet")
    rows = [r for r in zip(*[c.to_pylist() for c in table.columns]) if r[0] != "Respondent"]
    return folder, rows, table.column_names, pq.read_table(f"{folder}/question_catalog.parquet").to_pylist()


def test_topline_counts_every_answer(spark, tables):
    folder, rows, _, catalog = tables
    expected = []
    for q in catalog:
        if q["kind"] not in ("single", "multi"):
            continue
        own = [items(r[q["pos"]]) if q["kind"] == "multi" else {trimmed(r[q["pos"]])} - {"", "NA"} for r in rows]
        counts, answering = Counter(a for answers in own for a in answers), sum(map(bool, own))
        for place, (answer, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0].encode())), 1):
            expected.append((q["pos"], q["header"], answer, n, answering, n / answering, place))
    assert sorted(map(tuple, jobs.run_survey_topline(spark, folder).collect())) == sorted(expected)


def test_salary_drivers_explain_their_share(spark, tables):
    folder, rows, _, catalog = tables
    expected = {}
    for q in catalog:
        groups = defaultdict(list)
        for r in rows:
            if q["kind"] == "single" and trimmed(r[q["pos"]]) not in ("", "NA") and trimmed(r[152]) not in ("", "NA"):
                groups[trimmed(r[q["pos"]])].append(float(trimmed(r[152])))
        groups = [g for g in groups.values() if len(g) >= 10]
        if groups:
            flat, means = [x for g in groups for x in g], [statistics.fmean(g) for g in groups for _ in g]
            share = statistics.pvariance(means) / statistics.pvariance(flat) if len(set(flat)) > 1 else None
            expected[q["pos"]] = (q["header"], len(groups), len(flat), share)
    found = jobs.run_salary_drivers(spark, folder).collect()
    assert {r.pos: (r.header, r.n_groups, r.n) for r in found} == {pos: e[:3] for pos, e in expected.items()}
    assert all(r.explained == pytest.approx(expected[r.pos][3], abs=1e-9) for r in found)
    assert [r.pos for r in found] == [r.pos for r in sorted(found, key=lambda r: (r.explained is None, -(r.explained or 0), r.pos))]


def test_tools_used_together(spark, tables):
    folder, rows, names, _ = tables
    places = {q: names.index(q) for q in ("ides", "languages")}
    own = [[(q, i) for q, at in places.items() for i in items(r[at])] for r in rows]
    both = Counter(pair for tools in own for pair in combinations(sorted(tools, key=lambda t: (t[0], t[1].encode())), 2))
    expected = {}
    for (a, b), n in both.items():
        if n >= 10:
            base = [set(tools) for tools in own if {a[0], b[0]} <= {q for q, _ in tools}]
            n_a, n_b = sum(a in t for t in base), sum(b in t for t in base)
            expected[a + b] = (len(base), n_a, n_b, n, pytest.approx(n * len(base) / (n_a * n_b)))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.run_tools_used_together(spark, folder).collect()}
    assert found == expected


def test_weights_meet_all_totals(spark, tables):
    folder, rows, names, _ = tables
    at = [names.index(n) for n in ("country", "education", "professional")]
    people = [([trimmed(r[i]) or "NA" for i in at], trimmed(r[152]) not in ("", "NA")) for r in rows]
    for i in range(3):
        paid = Counter(values[i] for values, has in people if has)
        for values, _ in people:
            values[i] = values[i] if paid[values[i]] >= 10 else "Other"
    known = [{values[i] for values, has in people if has} for i in range(3)]
    people = [(v, has) for v, has in people if all(v[i] in known[i] for i in range(3))]
    found = jobs.run_survey_weights(spark, folder).collect()
    assert {tuple(r)[:3]: r.n_salaries for r in found} == Counter(tuple(v) for v, has in people if has)
    for i in range(3):
        totals, sums = Counter(v[i] for v, _ in people), Counter()
        for r in found:
            sums[r[i]] += r.n_salaries * r.weight
        assert all(sums[value] == pytest.approx(totals[value], rel=1e-6) for value in known[i])


def test_weights_that_cannot_exist_fail_the_job(spark):
    # Made-up rows: the two statuses have one salary country each, but opposite totals.
    rows = [("a", "x", "p", "1")] * 10 + [("b", "x", "q", "1")] * 10 + [("a", "x", "q", "NA")] * 5
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "respondent string, country string, education string, professional string, salary string")
    with pytest.raises(ValueError):
        survey_weights(df, most_jobs=3).collect()


def test_estimates_are_no_worse_than_the_median(spark, tables):
    folder, rows, _, _ = tables
    given = defaultdict(list)
    for r in rows:
        given[r[0]] += [float(trimmed(r[152]))] if trimmed(r[152]) not in ("", "NA") else []
    found = {r.respondent: r for r in jobs.run_salary_estimates(spark, folder).collect()}
    assert set(found) == set(given) and all(r.estimate > 0 for r in found.values())
    assert all((r.salary is None) if not given[i] else r.salary == pytest.approx(statistics.fmean(given[i])) for i, r in found.items())
    paid = [r for r in found.values() if (r.salary or 0) > 0]
    median = statistics.median(r.salary for r in paid)
    error = statistics.fmean(abs(math.log(r.estimate / r.salary)) for r in paid)
    assert error <= 1.05 * statistics.fmean(abs(math.log(median / r.salary)) for r in paid)


def test_estimates_never_use_the_own_salary(spark):
    columns = "respondent string, country string, education string, professional string, languages string, salary string"
    people = [(str(i), "a" if i % 2 else None, "x", "p", "C; Java", str(1000 + i)) for i in range(30)]
    before = {r.respondent: r.estimate for r in salary_estimates(spark.createDataFrame(people, columns)).collect()}
    changed = [*people[:7], (*people[7][:5], "9e9"), *people[8:]]
    assert {r.respondent: r.estimate for r in salary_estimates(spark.createDataFrame(changed, columns)).collect()}["7"] == before["7"]
    few = {r.respondent: r.estimate for r in salary_estimates(spark.createDataFrame([people[0], (*people[1][:5], "NA")], columns)).collect()}
    assert few["0"] is None and few["1"] == pytest.approx(1000)


def test_completeness_by_wave(spark, tables):
    folder, _, _, catalog = tables
    import csv
    import re

    n_rows, answered = Counter(), Counter()
    for line in pq.read_table(f"{folder}/export_lines.parquet").to_pylist():
        fields = next(csv.reader([line["line"]]), []) if line["line"] else []
        if fields and fields[0] != "Respondent":
            wave = int(m[1]) if (m := re.search("wave-([0-9]+)", line["file_name"])) else None
            n_rows[wave] += 1
            answered.update((wave, q["pos"]) for q in catalog if q["pos"] < len(fields) and trimmed(fields[q["pos"]]) not in ("", q["na_text"]))
    expected = {(w, q["pos"]): (q["header"], n, answered[w, q["pos"]], answered[w, q["pos"]] / n,
                                pytest.approx(sum(answered[w, p["pos"]] for p in catalog) / n / len(catalog))) for w, n in n_rows.items() for q in catalog}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.run_answer_completeness_by_wave(spark, folder).collect()} == expected


def test_more_respondents_take_more_tasks_and_do_not_share_one(spark, monkeypatch):
    from canvass.plans import estimates

    columns = "respondent string, country string, education string, professional string, languages string, salary string"
    people = spark.createDataFrame([(str(i), "ab"[i % 2], "x", "p", "C; Java", str(1000 + i)) for i in range(300)], columns)
    whole = {r.respondent: r.estimate for r in salary_estimates(people).collect()}
    monkeypatch.setattr(estimates, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(estimates, "MOST_LOOKED_UP", 1)
    dealt = salary_estimates(people)
    assert dealt.rdd.getNumPartitions() == 300 // 20 + 1
    assert {r.respondent: r.estimate for r in dealt.collect()} == pytest.approx(whole)
