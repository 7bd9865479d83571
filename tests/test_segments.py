"""Respondent segments, judged by plain Python. The made-up respondents belong to two clear kinds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from canvass.jobs.insights import run_respondent_segments
from canvass.plans.cube import QUESTIONS
from canvass.plans.segments import model_of, respondent_segments, settled, split_rows

BLANK = "".join(map(chr, range(33)))


def one_round(combinations, shares, chances):
    """Mean log-likelihood per row of a model, and the model after one more round."""
    fit, sizes, parts = 0.0, Counter(), defaultdict(Counter)
    for answers, n in combinations.items():
        joint = {k: share * math.prod(chances[k][q, a] for q, a in zip(QUESTIONS, answers)) for k, share in shares.items()}
        total = sum(joint.values())
        fit += n * math.log(total)
        for k, p in joint.items():
            sizes[k] += n * p / total
            for q, a in zip(QUESTIONS, answers):
                parts[k][q, a] += n * p / total
    rows = sum(combinations.values())
    return fit / rows, {k: size / rows for k, size in sizes.items()}, {k: {c: v / sizes[k] for c, v in parts[k].items()} for k in sizes}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segments_fit_better_than_one_and_hardly_improve(spark, data_dir, folder):
    table = pq.read_table(f"{data_dir}/{folder}/responses.parquet", columns=["respondent", *QUESTIONS]).to_pylist()
    combinations = Counter(tuple((r[q] or "").strip(BLANK) or "NA" for q in QUESTIONS) for r in table if r["respondent"] != "Respondent")
    rows = run_respondent_segments(spark, f"{data_dir}/{folder}").collect()

    shares = {r.segment: r.share for r in rows}
    chances = defaultdict(dict)
    for r in rows:
        chances[r.segment][r.question, r.answer] = r.probability
    answers = {(q, a) for combination in combinations for q, a in zip(QUESTIONS, combination)}
    assert len(rows) == 5 * len(answers) and all(set(c) == answers for c in chances.values())
    assert [shares[k] for k in range(1, 6)] == sorted(shares.values(), reverse=True) and math.isclose(sum(shares.values()), 1)
    for k in chances:
        for q in QUESTIONS:
            assert math.isclose(sum(p for (of, _), p in chances[k].items() if of == q), 1)

    n = sum(combinations.values())
    alone = Counter()
    for combination, count in combinations.items():
        alone.update({(q, a): count for q, a in zip(QUESTIONS, combination)})
    single = sum(c * math.log(c / n) for c in alone.values()) / n
    fit, shares, chances = one_round(combinations, shares, chances)
    after = one_round(combinations, shares, chances)[0]
    assert fit > single and after - fit <= 0.001 * (fit - single)


def test_two_clear_kinds_are_found_also_from_a_small_start(spark, monkeypatch):
    monkeypatch.setattr("canvass.plans.segments.START_COMBINATIONS", 6)
    kinds = [("yes", f"north {i}", "phd", "maths", "phd") for i in range(5)] + [("no", f"south {i}", "none", "arts", "none") for i in range(5)]
    rows = [(str(i), *kinds[i % 10]) for i in range(300)] + [("Respondent", *QUESTIONS)]
    survey = spark.createDataFrame(rows, ["respondent", *QUESTIONS])
    found = respondent_segments(survey, segments=2).where("question = 'professional'").collect()
    assert all(min(r.probability, 1 - r.probability) < 1e-6 and abs(r.share - 0.5) < 1e-6 for r in found) and len(found) == 4
    assert respondent_segments(survey.limit(0)).count() == 0


def test_few_rounds_are_enough_where_answers_hardly_depend_on_each_other():
    random = np.random.default_rng(1)
    codes = np.stack([random.integers(0, 30, 20_000) + 30 * i for i in range(5)], axis=1)
    question, n, calls = np.repeat(np.arange(5), 30), np.ones(20_000), []

    def split(model):
        parts, fit = split_rows(codes, n, model)
        calls.append(fit)
        return parts, fit

    counts = np.bincount(codes.ravel(), minlength=150).astype(float)
    single = counts @ np.log(counts / len(n))
    model = settled(split, model_of(counts[:, None] * random.dirichlet(np.ones(5), 150), question), question, single)
    parts, fit = split_rows(codes, n, model)
    after = split_rows(codes, n, model_of(parts, question))[1]
    assert fit > single and after - fit <= 0.001 * (fit - single) and len(calls) < 100
