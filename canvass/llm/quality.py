"""Quality rules: plain counts, and how far a text strays from its language.

The common words of a language are those that most of its documents hold. The
shares of these words and of character classes over all its other documents are
a document's reference. A document whose own shares lie far from them, by
Jensen-Shannon distance, is symbol noise, a table, a word list or text in
another language. Short documents are not judged by their shares, since a few
words say little about them. Languages with few documents have no words of their
own; their documents are compared with the whole corpus by letters, digits and
signs alone, which differ little between languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.order import top_k_per_group, value_order
from canvass.session import checkpointed

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\r\x0b\x0c"
LEAST_WORDS = 50
LEAST_WORDS_FOR_SHARES = 80
FARTHEST_CLASSES = 0.25
FARTHEST_WORDS = 0.33

# Common words learnt for each language, and the least documents that it needs for them.
COMMON_WORDS = 30
LEAST_DOCUMENTS = 50
# A language also needs this share of all documents, so there are at most a thousand.
LEAST_SHARE = 0.001

# Lower case, upper case, digits, white space, punctuation, symbols, letters beyond ASCII, and the
# later bytes of those letters, which are not counted.
CLASSES = np.full(256, 5, dtype=np.uint8)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = 0, 1, 2
CLASSES[[ord(c) for c in WHITE]] = 3
CLASSES[[ord(c) for c in ".,;:!?'\"()-"]] = 4
CLASSES[192:], CLASSES[128:192] = 6, 7
LETTERS, OTHERS = (0, 1, 6), (2, 3, 4, 5)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<int>, words array<int>"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows)))
    for i in range(width):
        covered[starts + i] = True
    return int(covered.sum())


def common_words(docs: DataFrame, text_col: str, lang_col: str) -> dict[str | None, list[str]]:
    """The words that most documents hold, for every language with enough documents, most common first.

    Words are counted once a document, so neither long nor repetitive texts can set them.
    """
    sizes = docs.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    least = F.greatest(F.lit(LEAST_DOCUMENTS), LEAST_SHARE * F.sum("n"))
    least = sizes.agg(least.alias("least")).first()["least"]
    langs = [row.lang for row in sizes.where(F.col("n") >= least).collect()] if least else []
    known = F.col(lang_col).isin([lang for lang in langs if lang is not None])
    if None in langs:
        known = known | F.col(lang_col).isNull()
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), r"[\x20\x09-\x0D]+"))
    counts = docs.where(known).select(F.col(lang_col).alias("lang"), F.explode(words).alias("word")).where("word != ''")
    counts = counts.groupBy("lang", "word").agg(F.count("*").alias("n"))
    found = {lang: [] for lang in langs}
    for row in top_k_per_group(counts, "lang", value_order("n", "word"), COMMON_WORDS).orderBy("lang", "place").collect():
        found[row.lang].append(row.word)
    return found


def text_measures(text: str | None, common: list[str]) -> tuple:
    """Counts of one text, in the order of MEASURES."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    seen = Counter(text.lower().encode("utf-8", "replace").split()) if common else {}
    own = [seen.get(w.encode(), 0) for w in common]
    classes = np.bincount(CLASSES[np.frombuffer(data, dtype=np.uint8)], minlength=8)[:7]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), classes.tolist(), [*own, len(words) - sum(own)])


def measured(common: dict[str | None, list[str]]) -> Callable[[Column, Column], Column]:
    """text_measures in Arrow batches, with the common words of each language."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_measures(t, common.get(lang, [])) for t, lang in zip(texts, langs)], columns=names)

    return F.pandas_udf(measure, MEASURES)


def shares(counts: Column) -> Column:
    """Counts divided by their sum; zeros for an empty text."""
    total = F.aggregate(counts, F.lit(0).cast("double"), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares, from 0 (equal) to 1 (nothing in common)."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def distance(own: Column, total: Column) -> Column:
    """Jensen-Shannon distance of a document's shares from those of all others in the sums; zero without others."""
    others = without(total, own)
    some = F.exists(others, lambda n: n > 0) & F.exists(own, lambda n: n > 0)
    return F.when(some, jensen_shannon(shares(own), shares(others))).otherwise(0.0)


def column_sums(counts: str) -> Column:
    """The sum of a list column at each of its places, as an array."""
    places = len(LETTERS + OTHERS) if counts == "classes" else COMMON_WORDS + 1
    return F.array(*[F.coalesce(F.sum(F.get(counts, F.lit(i)).cast("long")), F.lit(0)) for i in range(places)])


def without(total: Column, own: Column) -> Column:
    """What the other documents hold: the sums less a document's own counts."""
    return F.zip_with(F.slice(total, 1, F.size(own)), own, lambda a, b: a - b)


def coarse(classes: Column) -> Column:
    """Character classes with all letters as one, whatever their script and case."""
    return F.array(sum(F.get(classes, F.lit(i)) for i in LETTERS), *[F.get(classes, F.lit(i)) for i in OTHERS])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  farthest_classes: float = FARTHEST_CLASSES, farthest_words: float = FARTHEST_WORDS) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``base_failed`` marks texts under 50 words or with more than half their
    words in repeated windows. ``kept`` is false for those, and for texts of at
    least ``LEAST_WORDS_FOR_SHARES`` words whose character classes or common
    words lie too far from the other documents of their language. A document
    without others to compare with has distance zero. Null texts have no words, a null
    language is one of its own, repeated rows stay repeated and other columns
    are ignored. Very long texts are read whole, each in one task.
    """
    common = common_words(docs, text_col, lang_col)
    measures = checkpointed(docs.select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), measured(common)(F.col(text_col), F.col(lang_col)).alias("m")
    ).select("_id", "lang", "m.*"))
    own = F.size("words") > 1
    sums = measures.groupBy(F.when(own, F.col("lang")).alias("_lang"), own.alias("_own")).agg(
        column_sums("classes").alias("class_sums"), column_sums("words").alias("word_sums"))
    sums = checkpointed(sums)
    everywhere = sums.select(F.posexplode("class_sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos")
    everywhere = F.lit([row.n for row in everywhere.collect()]).cast("array<bigint>")
    judged = measures.join(F.broadcast(sums.where("_own")), F.col("lang").eqNullSafe(F.col("_lang")) & own, "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumns({
        "base_failed": failed,
        "class_distance": F.when(own, distance(F.col("classes"), F.col("class_sums"))).otherwise(
            distance(coarse(F.col("classes")), coarse(everywhere))),
        "word_distance": F.when(own, distance(F.col("words"), F.col("word_sums"))).otherwise(0.0),
    })
    far = (F.col("class_distance") > farthest_classes) | (F.col("word_distance") > farthest_words)
    kept = ~F.col("base_failed") & ((F.col("n_words") < LEAST_WORDS_FOR_SHARES) | ~far)
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "class_distance", "word_distance")
