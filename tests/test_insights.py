"""Intervals, spellings and resubmitted forms, recomputed row by row in plain Python on the tables and on rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from canvass.jobs import insights as jobs
from canvass.plans import survey as reports
from canvass.plans.intervals import salary_intervals
from canvass.plans.resubmitted import ANSWERS_PER_KEY, KEYS, form_keys, same_person_forms
from canvass.plans.spellings import merge_misspelled_answers, misspellings
from canvass.sources.tables import read_responses

BLANK = "".join(map(chr, range(33)))
MISSING = (None, "", "NA")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    table = pq.read_table(f"{folder}/responses.parquet")
    return folder, [r for r in zip(*[c.to_pylist() for c in table.columns]) if r[0] != "Respondent"]


def trimmed(cell):
    return cell.strip(BLANK) if cell is not None else None


def means_of_draws(values, draws=20_000, seed=1):
    """Means of as many values as there are, drawn with repeats."""
    kept, counts = np.unique(values, return_counts=True)
    taken = np.random.default_rng(seed).multinomial(len(values), counts / len(values), draws)
    return kept[0] + taken @ (kept - kept[0]) / len(values)


def assert_bounds(values, low, high):
    means, slack = means_of_draws(np.array(values)), 1e-9 * max(map(abs, values))
    assert (means < low - slack).mean() <= 0.05 and (means > high + slack).mean() <= 0.05
    assert (means <= low + slack).mean() >= 0.01 and (means >= high - slack).mean() >= 0.01


def test_intervals_hold_the_middle_of_all_draws(spark, tables):
    folder, rows = tables
    salaries = defaultdict(list)
    for r in rows:
        country, education, salary = (trimmed(r[i]) for i in (3, 6, 152))
        if salary not in MISSING:
            if country not in MISSING:
                salaries["country", country].append(float(salary))
            if country == "United States":
                salaries["us_education", education].append(float(salary))
    found = {(r.report, r.answer): r for r in jobs.run_salary_intervals(spark, folder).collect()}
    assert set(found) == {group for group, own in salaries.items() if len(own) >= 10}
    survey = read_responses(spark, folder)
    means = {("country", r[0]): r[1] for r in reports.salary_by_country_ranked(survey).collect()}
    means |= {("us_education", r[0]): r[1] for r in reports.us_salary_by_education_ranked(survey).collect()}
    for group, row in found.items():
        assert (row.n, row.avg_salary) == (len(salaries[group]), means[group])
        assert_bounds(salaries[group], row.low, row.high)


def paid(spark, groups):
    rows = [("1", country, None, str(salary)) for country, own in groups.items() for salary in own]
    return spark.createDataFrame(rows, "respondent string, country string, education string, salary string")


def test_intervals_of_uneven_equal_and_split_groups(spark):
    draw = np.random.default_rng(3)
    groups = {"one rich": [100.0] * 11 + [1e7], "equal": [0.1] * 12, "few": [5.0] * 9, "wide": draw.lognormal(10, 1, 3_000).round(2).tolist(),
              "United States": [70_000.0] * 6 + [80_000.5] * 6}
    survey = paid(spark, groups)
    whole, split = ({(r.report, r.answer): r for r in salary_intervals(survey, **options).collect()} for options in ({}, {"values_per_part": 40}))
    assert set(whole) == set(split) == {("country", c) for c in groups if c != "few"} | {("us_education", None)}
    assert whole["country", "equal"].low == whole["country", "equal"].high == whole["country", "equal"].avg_salary
    assert whole["country", "one rich"].low == 100.0
    for found in (whole, split):
        for (_, country), row in found.items():
            assert_bounds(groups[country or "United States"], row.low, row.high)
    again = salary_intervals(survey.repartition(7)).collect()
    assert {(r.report, r.answer): (r.low, r.high) for r in again} == {k: (r.low, r.high) for k, r in whole.items()}
    assert salary_intervals(survey.limit(0)).count() == 0


def one_edit(a, b):
    """Whether inserting, dropping or replacing a character, or swapping two neighbours, turns one text into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def standard_spellings(counts, ratio=100):
    sizes, names = Counter(), {}
    for (question, text), n in counts.items():
        sizes[question, text.lower()] += n
    for (question, text), n in sorted(counts.items(), key=lambda c: (-c[1], c[0][1])):
        names.setdefault((question, text.lower()), text)
    meant = {}
    for group, size in sizes.items():
        larger = [other for other, n in sizes.items() if other[0] == group[0] and n >= ratio * size and min(len(other[1]), len(group[1])) >= 5 and one_edit(group[1], other[1])]
        if larger:
            meant[group] = min(larger, key=lambda other: (-sizes[other], names[other]))
    found = {}
    for (question, text), n in counts.items():
        group = question, text.lower()
        while group in meant:
            group = meant[group]
        found[question, text] = (n, names[group])
    return found


def test_spellings_of_all_answers(spark, tables):
    folder, rows = tables
    counts = Counter()
    for r in rows:
        counts[("country", trimmed(r[3]) or "")] += 1
        for question, cell in (("languages", r[88]), ("ides", r[96])):
            counts.update((question, trimmed(item)) for item in (cell.split(";") if cell not in MISSING else []))
    counts = {key: n for key, n in counts.items() if key[1] not in MISSING}
    found = {(r.question, r.answer): (r.n, r.standard) for r in jobs.run_merge_misspelled_answers(spark, folder).collect()}
    assert found == standard_spellings(counts)


def test_chains_of_misspellings_and_case(spark):
    texts = {"Germany": 10_000, "germany": 400, "Gremany": 100, "Gremanny": 1, "Grmany": 2, "GermXny": 3, "Germayn": 50, "ermany": 95, "Garmany": 94, "Iran": 500, "Iraq": 5,
             "Österreich": 300, "Osterreich": 2, "Österriech": 1, "Spain ": 0}
    rows = [("1", country, None, None) for country, n in texts.items() for _ in range(n)] + [("1", None, " Germany;GERMANY; ;NA", "NA")]
    survey = spark.createDataFrame(rows, "respondent string, country string, languages string, ides string")
    found = {(r.question, r.answer): (r.n, r.standard) for r in merge_misspelled_answers(survey).collect()}
    counts = {("country", c): n for c, n in texts.items() if n} | {("languages", "Germany"): 1, ("languages", "GERMANY"): 1}
    assert found == standard_spellings(counts)
    assert found["country", "Gremanny"] == (1, "Germany") and found["country", "Iraq"] == (5, "Iraq")
    assert merge_misspelled_answers(survey.limit(0)).count() == 0


def test_all_single_edits_are_seen(spark):
    draw = np.random.default_rng(5)
    texts = sorted({"".join("abé"[i] for i in draw.integers(0, 3, int(draw.integers(5, 8)))) for _ in range(150)})
    groups = spark.createDataFrame([("q", t, 1 if i % 2 else 100, t) for i, t in enumerate(texts)], "question string, text string, size long, name string")
    expected = {t: min((o for o in texts[::2] if one_edit(t, o)), default=None) for t in texts[1::2]}
    assert {r.text: r.of for r in misspellings(groups).collect()} == {t: o for t, o in expected.items() if o}


def similar_pairs(rows, least=0.9):
    forms = {(r[0], frozenset((i, trimmed(c)) for i, c in enumerate(r) if 0 < i < 154 and trimmed(c) not in MISSING)) for r in rows}
    found = {}
    for (one, a), (other, b) in combinations([f for f in forms if len(f[1]) >= 20], 2):
        shared = len(a & b) if one != other else 0
        if shared and shared / (len(a) + len(b) - shared) >= least:
            pair = min(one, other), max(one, other)
            found[pair] = max(found.get(pair, 0), shared / (len(a) + len(b) - shared))
    return found


def assert_found(found, expected):
    assert found.items() <= expected.items() and len(found) >= 0.95 * len(expected)
    assert all(pair in found for pair, similarity in expected.items() if similarity == 1)


def test_forms_sent_under_another_id(spark, data_dir):
    rows = [r for r in zip(*[c.to_pylist() for c in pq.read_table(f"{data_dir}/sf0.001/responses.parquet").columns]) if r[0] != "Respondent"]
    found = {(r.respondent_a, r.respondent_b): r.similarity for r in jobs.run_same_person_forms(spark, f"{data_dir}/sf0.001").collect()}
    assert_found(found, similar_pairs(rows))


def test_changed_sparse_and_copied_forms(spark):
    draw, rows = np.random.default_rng(6), []
    for person in range(60):
        form = [f"{a}" if a else "NA" for a in draw.integers(0, 5, 153)]
        for again in range(6):
            changed = list(form)
            for i in draw.choice(153, int(draw.integers(0, 16)) if again else 0, replace=False):
                changed[i] = draw.choice(["", " NA", "other", f" {form[i]}\t"])
            rows.append((f"r{person}-{again}", *changed))
    rows += [(f"copy{i}", *rows[0][1:]) for i in range(20)] + [rows[3], ("Respondent", *rows[0][1:])]
    rows += [(f"short{i}", *["x"] * n, *[None] * (153 - n)) for i, n in enumerate((19, 19, 20, 20, 22, 23))]
    survey = spark.createDataFrame(rows, ", ".join(f"q{i} string" for i in range(154)).replace("q0 ", "respondent "))
    found = {(r.respondent_a, r.respondent_b): r.similarity for r in same_person_forms(survey).collect()}
    expected = similar_pairs([r for r in rows if r[0] != "Respondent"])
    assert len(expected) > 300
    assert_found(found, expected)
    assert same_person_forms(survey.limit(0)).count() == 0


def test_thirty_keys_find_nearly_all_forms_of_similarity_nine_tenths():
    random = np.random.default_rng(3)
    forms = random.integers(-2**62, 2**62, (4000, 57 + 3))
    again = forms.copy()
    again[:, :3] += 1  # 57 shared answers, 63 different ones
    given = np.ones(forms.shape, dtype=bool)
    keys, others = (form_keys(x, given, KEYS, ANSWERS_PER_KEY) for x in (forms, again))
    assert keys.shape[1] <= 30 and (keys == others).any(axis=1).mean() > 0.96
    assert len(np.unique(keys)) == keys.size
