"""Toxicity grades from an ordinal regression over sparse text features.

The model is a cumulative-link one: all grades share one weight per feature,
and ordered thresholds cut the weighted sum into grades. Features are the
distinct words of a text and the beginnings of those words, so inflected and
compound insults are recognised by their stem.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import checkpointed

SAMPLE_ROWS = 20_000
MAX_FEATURES = 20_000
STEM_LENGTHS = (3, 4, 5, 7)
WORD = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 64
CACHED_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a trailing star."""
    return [word] + [f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n]


def distinct_words(text: str | None) -> set[str]:
    """Lower-case letter runs of a text; a very long run is named by its beginning and a digest of the whole."""
    return {w if len(w) <= LONGEST_WORD else f"{w[:STEM_LENGTHS[-1]]}#{blake2b(w.encode(), digest_size=16).hexdigest()}"
            for w in WORD.findall((text or "").lower())}


@dataclass(frozen=True)
class SeverityModel:
    """Shared feature weights and the ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chance that the grade lies above each threshold, one column per threshold."""
        return _logistic(np.asarray(sums, dtype=float)[:, None] - np.array(self.thresholds)[None, :])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """(row, toxic, feature) of at most ``rows`` labelled ids, picked by the hash of the id.

    Rows without a label are not used; of several labels for one id the largest
    counts. A document without words has one row with a null feature.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
        .agg((F.max(label_col) > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(rows)
    )

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f for w in distinct_words(t) for f in word_features(w)}))

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = texts.join(F.broadcast(chosen), "_id").select("_id", "toxic", features(F.col("_text")).alias("features"))
    return checkpointed(found.select(F.col("_id").alias("row"), "toxic", F.explode_outer("features").alias("feature")))


def telling_features(sample: DataFrame, at_least: int = 5, least_z: float = 3.0, most: int = MAX_FEATURES) -> pd.DataFrame:
    """At most ``most`` features that are far more, or less, frequent in toxic rows: (feature, z), strongest first.

    z is the log odds ratio of the feature divided by its standard error.
    """
    n_toxic, n_all = sample.select("row", "toxic").distinct().agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = sample.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where(f"n >= {at_least}")
    bad, good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    odds = F.log(bad / (n_toxic + 1 - bad)) - F.log(good / (n_all - n_toxic + 1 - good))
    z = (odds / F.sqrt(1 / bad + 1 / good)).alias("z")
    return (counts.where("feature is not null").select("feature", z).where(F.abs("z") >= least_z)
            .orderBy(F.desc(F.abs("z")), "feature").limit(most).toPandas())


def severity_grades(toxic: np.ndarray, hits: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades 0 to ``grades`` from yes-or-no labels.

    Clean documents have grade 0. Toxic ones are split into equal parts by
    their number of features that speak for toxicity.
    """
    cuts = np.quantile(hits[toxic > 0], np.arange(1, grades) / grades)
    return np.where(toxic > 0, 1 + np.searchsorted(cuts, hits, side="left"), 0)


def fit_severity(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, names: list[str],
                 steps: int = 400, rate: float = 0.05, penalty: float = 0.3) -> SeverityModel:
    """Fit shared weights and ordered thresholds by gradient steps on the penalised likelihood.

    Document ``rows[i]`` holds the feature ``names[cols[i]]``; ``grades`` has one entry per document.
    """
    n, levels = len(grades), int(grades.max())
    params = np.concatenate([np.zeros(len(names)), np.arange(1, levels + 1, dtype=float)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, cuts = params[: len(names)], np.concatenate([[-np.inf], params[len(names):], [np.inf]])
        sums = np.bincount(rows, weights[cols], minlength=n)
        upper, lower = _logistic(cuts[grades + 1] - sums), _logistic(cuts[grades] - sums)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(cols, (up - low)[rows], minlength=len(names)) + penalty * weights
        shift = np.bincount(grades, -up, minlength=levels + 1)[:levels] + np.bincount(grades, low, minlength=levels + 1)[1:]
        gradient = np.concatenate([slope, shift]) / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[len(names):] = np.maximum.accumulate(params[len(names):])
    return SeverityModel(dict(zip(names, params[: len(names)].tolist())), tuple(params[len(names):].tolist()))


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Train on a bounded sample of labelled documents (``sample_rows``).

    Only features that tell the two classes apart reach the driver. Without
    any such feature, or with labels of one class only, there is nothing to learn from and the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)
    vocabulary = telling_features(sample)
    if vocabulary.empty:
        return SeverityModel({}, (10.0,))
    known = sample.sparkSession.createDataFrame(vocabulary.reset_index(names="col")[["col", "feature"]])
    held = sample.join(F.broadcast(known), "feature", "left").groupBy("row").agg(
        F.max("toxic").alias("toxic"), F.array_sort(F.collect_set("col")).alias("cols")).orderBy("row").toPandas()
    if held["toxic"].nunique() < 2:
        return SeverityModel({}, (10.0,))
    counts = held["cols"].map(len).to_numpy()
    rows, cols = np.repeat(np.arange(len(held)), counts), np.concatenate(held["cols"].to_numpy()).astype(int)
    hits = np.bincount(rows, vocabulary["z"].to_numpy()[cols] > 0, minlength=len(held))
    grades = severity_grades(held["toxic"].to_numpy(), hits)
    return fit_severity(rows, cols, grades, vocabulary["feature"].tolist())


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic_chance`` to every document.

    Whole texts are read. Null and empty texts are scored as texts without any
    feature. Existing columns with these two names are replaced.
    """
    known = F.pandas_udf(_scorer(model), "severity double, toxic_chance double")
    scored = docs.drop("severity", "toxic_chance").withColumn("_scores", known(F.col(text_col)))
    return scored.select("*", "_scores.severity", "_scores.toxic_chance").drop("_scores")


def _scorer(model: SeverityModel):
    def scores(texts: pd.Series) -> pd.DataFrame:
        own: dict[str, tuple[str, ...]] = {}
        sums = np.zeros(len(texts))
        for row, text in enumerate(texts):
            found: set[str] = set()
            for word in distinct_words(text):
                features = own.get(word)
                if features is None:
                    if len(own) >= CACHED_WORDS:
                        own.clear()
                    features = own[word] = tuple(f for f in word_features(word) if f in model.weights)
                found.update(features)
            sums[row] = sum(model.weights[f] for f in sorted(found))
        above = model.above(sums)
        return pd.DataFrame({"severity": above.sum(axis=1), "toxic_chance": above[:, 0]})

    scores.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return scores


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
