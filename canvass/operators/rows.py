"""Row operators: pick answers by position, keep cohorts, drop missing and header rows.

Each takes a DataFrame and returns a DataFrame, so they chain with
``DataFrame.transform``. They are narrow: no shuffle, and plain comparisons
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, is_missing
from canvass.layout import ITEM_SEPARATOR, NA, RESPONDENT_HEADER


def select_positions(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Pick columns by their zero-based position and give them names."""
    columns = df.columns
    return df.select([F.col(f"`{columns[index]}`").alias(name) for name, index in positions.items()])


def filter_cohort(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose answer equals the value exactly: case-sensitive, untrimmed, never null."""
    return df.where(F.col(column) == F.lit(value))


def drop_missing(df: DataFrame, columns: Iterable[str], na: str = NA) -> DataFrame:
    """Drop a row when any listed answer is null, empty or exactly the missing marker."""
    keep = F.lit(True)
    for name in columns:
        keep = keep & ~is_missing(F.col(name), na)
    return df.where(keep)


def is_header_row(headers: Mapping[str, str]) -> Column:
    """True when any listed cell holds its header text exactly; null cells never match."""
    matches = F.lit(False)
    for name, text in headers.items():
        matches = matches | F.col(name).eqNullSafe(F.lit(text))
    return matches


def drop_header_rows(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Drop header lines that appear as data rows, recognised by their values anywhere."""
    return df.where(~is_header_row(headers))


def drop_respondent_headers(df: DataFrame, column: str = "respondent") -> DataFrame:
    """Drop header rows, recognised by the respondent id column holding its header text."""
    return drop_header_rows(df, {column: RESPONDENT_HEADER})


def explode_answers(
    df: DataFrame,
    column: str,
    item: str,
    keep: Iterable[str] = (),
    sep: str = ITEM_SEPARATOR,
    na: str = NA,
) -> DataFrame:
    """One row per item mention of a multi-select answer, repeats kept.

    Cells that are null, empty or exactly the missing marker give no rows.
    """
    return df.select(*[F.col(k) for k in keep], F.explode(answer_items(F.col(column), sep, na)).alias(item))
