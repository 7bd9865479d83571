"""Answers that mean the same: different case, and typing errors of one edit.

Two texts are one edit apart exactly if dropping at most one character from each
gives the same text and the dropped places fit together. So texts are joined
on what is left after a drop, and no text is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, is_answered, trim_answer
from canvass.plans.survey import not_header
from canvass.session import checkpointed

LEAST_CHARS = 5
LEAST_RATIO = 100


def answer_texts(survey: DataFrame) -> DataFrame:
    """Countries, languages and IDEs as respondents wrote them, with their occurrences: (question, answer, n)."""
    def named(question: str, texts: Column) -> Column:
        return F.transform(texts, lambda text: F.struct(F.lit(question).alias("question"), text.alias("answer")))

    texts = F.concat(named("country", F.array(trim_answer("country"))), *[named(q, answer_items(q)) for q in ("languages", "ides")])
    rows = survey.where(not_header()).select(F.explode(texts).alias("text")).select("text.*")
    return rows.where(is_answered("answer")).groupBy("question", "answer").agg(F.count("*").alias("n"))


def with_one_dropped(groups: DataFrame, least_chars: int) -> DataFrame:
    """Every group's text whole (place 0) and without each of its characters: ``rest``, ``place`` and the dropped character."""
    long_enough = groups.where(F.length("text") >= least_chars).select("*", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("place"))
    text, place = F.col("text"), F.col("place")
    before = F.substr(text, F.lit(1), F.greatest(place - 1, F.lit(0)))
    return long_enough.select("*", F.concat(before, F.substr(text, place + 1)).alias("rest"), F.substr(text, place, F.lit(1)).alias("dropped"))


def misspellings(groups: DataFrame, least_chars: int = LEAST_CHARS, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """For every group that is a typing error of a far larger one, the largest such group: (question, text, of, name).

    ``groups`` has (question, text, size, name). One edit inserts, drops or replaces a character or swaps two neighbours.
    """
    written = with_one_dropped(groups, least_chars).alias("a")
    meant = with_one_dropped(groups.where(F.col("size") >= least_ratio), least_chars).alias("b")
    a, b = F.col("a.place"), F.col("b.place")
    inserted = (a == 0) != (b == 0)
    replaced = (a > 0) & (a == b)
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & (F.col("a.dropped") == F.col("b.dropped"))
    near = written.join(meant, (F.col("a.question") == F.col("b.question")) & (F.col("a.rest") == F.col("b.rest"))
                        & (F.col("b.size") >= F.col("a.size") * least_ratio) & (inserted | replaced | swapped))
    largest = F.min(F.struct((-F.col("b.size")).alias("size"), F.col("b.name").alias("name"), F.col("b.text").alias("of")))
    return near.groupBy("a.question", "a.text").agg(largest.alias("best")).select("question", "text", "best.of", "best.name")


def merge_misspelled_answers(survey: DataFrame, least_chars: int = LEAST_CHARS, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """The spelling to use for every text: (question, answer, n, standard).

    Texts that differ only in case form a group, named after its most frequent text. A group with at most a hundredth of the size of
    another, one edit away, joins it; that one may itself join a third. Sizes grow a hundredfold with every
    step, so following them to the end takes few rounds.
    """
    texts = checkpointed(answer_texts(survey))
    most = F.min(F.struct((-F.col("n")).alias("n"), "answer"))["answer"]
    groups = checkpointed(texts.groupBy("question", F.lower("answer").alias("text")).agg(F.sum("n").alias("size"), most.alias("name")))
    joined = checkpointed(misspellings(groups, least_chars, least_ratio))
    while True:
        onward = joined.select("question", F.col("text").alias("of"), F.col("of").alias("next"), F.col("name").alias("next_name"))
        if joined.join(onward, ["question", "of"], "left_semi").isEmpty():
            break
        joined = checkpointed(joined.join(onward, ["question", "of"], "left").select(
            "question", "text", F.coalesce("next", "of").alias("of"), F.coalesce("next_name", "name").alias("name")))
    standard = groups.select("question", "text", "name").join(joined.select("question", "text", F.col("name").alias("meant")), ["question", "text"], "left")
    return texts.withColumn("text", F.lower("answer")).join(standard, ["question", "text"]).select(
        "question", "answer", "n", F.coalesce("meant", "name").alias("standard"))
