"""Forms that one person sent in again under another respondent id.

Such forms have nearly the same answers. Every form gets a few dozen keys, each
made of answers picked at random but in the same way for all forms (MinHash), so that forms
with nearly the same answers almost surely share a key. Only forms that do are compared.
Equal forms are compared once, however many respondents sent them.

The survey is read once more for the answers of the forms to compare, so that only
keys and fingerprints of all forms are ever saved or sent between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.answers import is_answered, trim_answer
from canvass.plans.survey import not_header
from canvass.session import checkpointed

LEAST_ANSWERS = 20
LEAST_SIMILARITY = 0.9
# Each of 30 keys is made of 20 answers. Two forms of similarity 0.9 share none in 1 of 49 cases, and two of similarity 0.5 share one in 1 of 35,000.
KEYS = 30
ANSWERS_PER_KEY = 20
BLOCK_ROWS = 512


def form_keys(answers: np.ndarray, given: np.ndarray, keys: int, answers_per_key: int) -> np.ndarray:
    """Keys of forms, one row per form.

    ``answers`` holds 64-bit hashes by position, ``given`` where there is an answer. Each factor puts all answers in another
    order, and the last one of a form's own answers is drawn.
    """
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, (keys, answers_per_key), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    starts = random.integers(0, 2**63, keys, dtype=np.uint64)
    spread = np.uint64(0x9E3779B97F4A7C15)
    mixed = (answers.astype(np.uint64) ^ random.integers(0, 2**63, answers.shape[1], dtype=np.uint64)) * spread
    mixed = np.ascontiguousarray(np.where(given, (mixed >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0)).T)
    found = np.zeros((keys, len(answers)), dtype=np.uint64)
    for i in range(keys):
        key = np.full(len(answers), starts[i])
        for factor in factors[i]:
            key = (key ^ (mixed * factor).max(axis=0)) * spread
            key ^= key >> np.uint64(29)
        found[i] = key
    return found.T.astype(np.int64)


def forms_of(survey: DataFrame, positions: range, least_answers: int) -> DataFrame:
    """Answered forms as (respondent, form, answers, n): hashes of the trimmed answers by position, null where there is none."""
    cells = F.array(*[F.col(f"`{survey.columns[i]}`") for i in positions if i < len(survey.columns)])

    texts = F.transform(cells, trim_answer)
    answers = F.transform(texts, lambda text: F.when(is_answered(text), F.xxhash64(text)))
    # Exploding an array of one keeps Spark from hashing the answers again for every column and filter.
    rows = survey.where(not_header()).select("respondent", F.explode(F.array(answers)).alias("answers"))
    form = F.struct(F.xxhash64("answers").alias("a"), F.xxhash64(F.lit(1), "answers").alias("b")).alias("form")
    return rows.select("respondent", "answers", F.size(F.array_compact("answers")).alias("n"), form).where(F.col("n") >= least_answers)


def same_person_forms(survey: DataFrame, least_answers: int = LEAST_ANSWERS, least_similarity: float = LEAST_SIMILARITY,
                      keys: int = KEYS, answers_per_key: int = ANSWERS_PER_KEY) -> DataFrame:
    """Pairs of respondents with nearly the same form: (respondent_a, respondent_b, similarity).

    Similarity is the number of shared answers divided by the number of different ones in both forms together, the
    highest if respondents have several forms. Positions 1 to 153 of the survey count. Equal forms are always found.
    """
    rows = forms_of(survey, range(1, 154), least_answers)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("mark").to_numpy(), return_index=True)
            for i in range(0, len(first), BLOCK_ROWS):
                block = batch.take(pa.array(first[i:i + BLOCK_ROWS]))
                cells = block.column("answers").flatten()
                values, given = cells.fill_null(0).to_numpy(), cells.is_valid().to_numpy(zero_copy_only=False)
                found = form_keys(values.reshape(len(block), -1), given.reshape(len(block), -1), keys, answers_per_key)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(np.repeat(block.column("mark").to_numpy(), keys))], ["key", "mark"])

    keyed = rows.select(F.col("form.a").alias("mark"), "answers").mapInArrow(keys_of, "key long, mark long")
    same_key = Window.partitionBy("key")
    met = keyed.select("key", "mark", F.min("mark").over(same_key).alias("least"), F.max("mark").over(same_key).alias("most"))
    met = checkpointed(met.where("least < most").select("key", "mark").distinct())
    a, b = met.alias("a"), met.alias("b")
    pairs = checkpointed(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.mark") < F.col("b.mark"))).select(
        F.col("a.mark").alias("mark_a"), F.col("b.mark").alias("mark_b")).distinct())

    wanted = pairs.select(F.explode(F.array("mark_a", "mark_b")).alias("mark")).distinct()
    forms = rows.withColumn("mark", F.col("form.a")).join(wanted, "mark", "left_semi").dropDuplicates(["form"])
    forms = checkpointed(forms.select("mark", "form", "answers", "n"))
    first, second = (forms.select(*[F.col(c).alias(f"{c}_{side}") for c in forms.columns]) for side in "ab")
    shared = F.size(F.filter(F.zip_with("answers_a", "answers_b", lambda x, y: x == y), lambda same: same))
    near = F.least("n_a", "n_b") >= least_similarity * F.greatest("n_a", "n_b")
    compared = pairs.join(first, "mark_a").join(second, "mark_b").where(near).select("form_a", "form_b", "n_a", "n_b", shared.alias("shared"))
    similar = compared.select("form_a", "form_b", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"))
    similar = checkpointed(similar.where(F.col("similarity") >= least_similarity))

    senders = checkpointed(rows.select("form", "respondent").distinct())
    one = senders.select(F.col("form").alias("form_a"), F.col("respondent").alias("one"))
    other = senders.select(F.col("form").alias("form_b"), F.col("respondent").alias("other"))
    several = senders.groupBy("form").count().where("count > 1").select(F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(1.0).alias("similarity"))
    sent = similar.unionByName(several).join(one, "form_a").join(other, "form_b").where("one <> other")
    return sent.groupBy(F.least("one", "other").alias("respondent_a"), F.greatest("one", "other").alias("respondent_b")).agg(
        F.max("similarity").alias("similarity"))
