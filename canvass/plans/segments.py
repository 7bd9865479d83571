"""Typical kinds of respondents, by how each kind answers five questions (latent classes).

Rows are reduced to counted answer combinations first. The model starts from the
most frequent combinations, fitted on Spark's driver, and is then improved over all of
them: each round splits every combination over the segments by its membership
probabilities and adds up the parts per answer. Rounds run in parallel over the
combinations; only the model, a few numbers per different answer, travels between them. After every two
rounds the model is also moved further in the direction they took, which saves most
of the rounds. They end when another one would hardly improve the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import trim_answer
from canvass.layout import NA
from canvass.plans.cube import QUESTIONS
from canvass.plans.survey import not_header
from canvass.session import checkpointed

SEGMENTS = 5
# Combinations that the first model is fitted on.
START_COMBINATIONS = 100_000
# Rounds end when one raises the lead over a single segment by less than this share of it.
LEAST_RISE = 0.0009
MOST_ROUNDS = 300
BLOCK_ROWS = 50_000
TINY = 1e-300


class Model(NamedTuple):
    """Shares of the segments, and the chance of every answer (rows) within each segment (columns)."""

    shares: np.ndarray
    chances: np.ndarray


def split_rows(codes: np.ndarray, n: np.ndarray, model: Model) -> tuple[np.ndarray, float]:
    """Counted combinations split over the segments: the parts summed per answer, and the log-likelihood.

    ``codes`` holds the row in the model of each combination's answers.
    """
    logs, parts, fit = np.log(model.chances + TINY), np.zeros_like(model.chances), 0.0
    for i in range(0, len(n), BLOCK_ROWS):
        of, rows = codes[i:i + BLOCK_ROWS], n[i:i + BLOCK_ROWS]
        member = logs[of].sum(axis=1) + np.log(model.shares + TINY)
        best = member.max(axis=1, keepdims=True)
        member = np.exp(member - best)
        total = member.sum(axis=1, keepdims=True)
        fit += float(rows @ (best + np.log(total))[:, 0])
        member *= rows[:, None] / total
        for k in range(parts.shape[1]):
            parts[:, k] += np.bincount(of.ravel(), np.repeat(member[:, k], of.shape[1]), len(parts))
    return parts, fit


def model_of(parts: np.ndarray, question: np.ndarray) -> Model:
    """The model with these parts per answer; ``question`` numbers the question of every answer."""
    sizes = np.stack([np.bincount(question, column) for column in parts.T], axis=1) + TINY
    return Model(sizes[0] / sizes[0].sum(), parts / sizes[question])


def moved_on(first: Model, second: Model, third: Model, question: np.ndarray) -> Model:
    """The model that two rounds are heading for (squared extrapolation), with every chance still above zero."""
    a, b, c = (np.vstack([m.shares, m.chances]) for m in (first, second, third))
    step, bend = b - a, c - 2 * b + a
    far = max(1.0, float(np.linalg.norm(step) / (np.linalg.norm(bend) + TINY)))
    ahead = np.maximum(a + 2 * far * step + far * far * bend, c / 10)
    return Model(ahead[0] / ahead[0].sum(), model_of(ahead[1:], question).chances)


def settled(split: Callable[[Model], tuple[np.ndarray, float]], model: Model, question: np.ndarray, single: float) -> Model:
    """Improve a model round by round until another one raises its lead over one segment by hardly anything."""
    path, fit = [model], -np.inf
    parts, now = split(model)
    for _ in range(MOST_ROUNDS):
        following = model_of(parts, question)
        parts, fit = split(following)
        if fit - now <= LEAST_RISE * (fit - single):
            return path[-1]
        path, now = [*path, following], fit
        if len(path) == 3:
            ahead = moved_on(*path, question)
            tried, reached = split(ahead)
            path = [path[-1]]
            if reached > now:
                path, parts, now = [ahead], tried, reached
    return path[-1]


def respondent_segments(survey: DataFrame, questions: tuple[str, ...] = QUESTIONS, segments: int = SEGMENTS) -> DataFrame:
    """Share of every segment, and the probability of every answer within it: (segment, question, answer, share, probability).

    Within a segment the answers to different questions are independent. Segments are numbered by falling share. Missing
    answers are the ordinary value ``NA``, and repeated rows count. No rows give no segments.
    """
    spark = survey.sparkSession
    answers = [F.coalesce(F.nullif(trim_answer(q), F.lit("")), F.lit(NA)).alias(q) for q in questions]
    combinations = checkpointed(survey.where(not_header()).select(*answers).groupBy(*questions).agg(F.count("*").alias("n")))
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("question"), F.col(q).alias("answer")) for i, q in enumerate(questions)])).alias("of")
    known = combinations.select(named, "n").groupBy("of.question", "of.answer").agg(F.sum("n").alias("n")).orderBy("question", "answer").toPandas()
    result = "segment int, question string, answer string, share double, probability double"
    if known.empty:
        return spark.createDataFrame([], result)

    question, count = known["question"].to_numpy(), known["n"].to_numpy(dtype=float)
    n = count[question == 0].sum()
    codes = spark.createDataFrame(known[["question", "answer"]].assign(code=range(len(known))), "question int, answer string, code int")
    coded = combinations
    for i, q in enumerate(questions):
        coded = coded.join(codes.where(F.col("question") == i).select(F.col("answer").alias(q), F.col("code").alias(f"code_{i}")), q)
    places = [f"code_{i}" for i in range(len(questions))]
    coded = checkpointed(coded.select("n", *places))

    frequent = coded.orderBy(F.desc("n"), *places).limit(START_COMBINATIONS).toPandas()
    of, rows = frequent[places].to_numpy(), frequent["n"].to_numpy(dtype=float)
    member = np.random.default_rng(7).dirichlet(np.ones(segments), len(rows)) * rows[:, None]
    start = np.stack([np.bincount(of.ravel(), np.repeat(part, len(questions)), len(known)) for part in member.T], axis=1)
    seen = np.bincount(of.ravel(), np.repeat(rows, len(questions)), len(known))
    alone = float(seen @ np.log(seen / rows.sum() + TINY))
    model = settled(lambda m: split_rows(of, rows, m), model_of(start, question), question, alone)
    # Answers outside the start tell nothing about the segment at first.
    chances = np.where(seen[:, None] > 0, model.chances, (count / n)[:, None])
    model = Model(model.shares, model_of(chances, question).chances)

    def split(m: Model) -> tuple[np.ndarray, float]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts, fit = np.zeros_like(m.chances), 0.0
            for batch in batches:
                more, gain = split_rows(batch[places].to_numpy(), batch["n"].to_numpy(dtype=float), m)
                parts, fit = parts + more, fit + gain
            yield pd.DataFrame({"code": range(-1, len(parts)), **{f"part_{k}": [fit, *parts[:, k]] for k in range(segments)}})

        columns = [f"part_{k}" for k in range(segments)]
        summed = coded.mapInPandas(sums, "code int, " + ", ".join(f"{c} double" for c in columns)).groupBy("code").agg(
            *[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("code")[columns].to_numpy()
        return summed[1:], float(summed[0, 0])

    model = settled(split, model, question, float(count @ np.log(count / n)))
    order = np.argsort(-model.shares, kind="stable")
    found = [known.assign(segment=place, question=[questions[i] for i in question], share=model.shares[k], probability=model.chances[:, k])
             for place, k in enumerate(order, 1)]
    return spark.createDataFrame(pd.concat(found)[["segment", "question", "answer", "share", "probability"]], result)
