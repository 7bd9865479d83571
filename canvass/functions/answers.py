"""Column functions for survey answers: trimming, missing markers, categories, lists.

All of them build JVM-side Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.layout import ITEM_SEPARATOR, NA, TRIM_CHARACTERS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_answer(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends of an answer.

    Inner characters, case and other white space such as U+00A0 are kept;
    null stays null and an all-blank answer becomes the empty text.
    """
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def is_missing(c: Column | str, na: str = NA) -> Column:
    """True when an answer is null, the empty text or exactly the missing marker."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(na))


def is_answered(c: Column | str, na: str = NA) -> Column:
    """The opposite of is_missing, never null."""
    return ~is_missing(c, na)


def in_category(c: Column | str, values: Iterable[str]) -> Column:
    """True when the answer equals one of the values exactly; false for null."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def split_answers(c: Column | str, sep: str = ITEM_SEPARATOR) -> Column:
    """Split a multi-select cell into its trimmed items, dropping empty ones.

    Order and repeats are kept, so ``Java; Java;`` gives ``[Java, Java]``;
    ``;`` and the empty cell give an empty list and a null cell gives null.
    """
    pieces = F.split(_col(c), F.lit("\\Q" + sep + "\\E"), -1)
    trimmed = F.transform(pieces, trim_answer)
    return F.filter(trimmed, lambda item: item != F.lit(""))


def answer_items(c: Column | str, sep: str = ITEM_SEPARATOR, na: str = NA) -> Column:
    """Items of a multi-select cell as the analyses count them.

    A cell that is null, empty or exactly the missing marker (before trimming)
    gives no items; any other cell gives split_answers of it. A padded
    `` NA `` or ``NA;Vim`` therefore yields an item ``NA``.
    """
    c = _col(c)
    return F.when(is_missing(c, na), F.array().cast("array<string>")).otherwise(split_answers(c, sep))
