"""Data-quality and size reports of a survey export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import is_answered, trim_answer
from canvass.operators.aggregate import value_counts
from canvass.operators.order import value_order, with_global_place
from canvass.plans.survey import not_header


def answered_cell(cell: Column, marker: Column) -> Column:
    """True when a cell holds an answer: not null, and trimmed neither empty nor the missing marker.

    Most cells carry no padding, so they are decided without trimming; only
    cells that start or end with a character up to U+0020 are trimmed, which
    spares copying long free-text answers.
    """
    padded = (F.substring(cell, 1, 1) <= F.lit(" ")) | (F.substring(cell, -1, 1) <= F.lit(" "))
    trimmed = trim_answer(cell)
    return (
        F.when(cell.isNull() | (cell == F.lit("")) | cell.eqNullSafe(marker), F.lit(False))
        .when(~padded, F.lit(True))
        .otherwise((trimmed != F.lit("")) & ~trimmed.eqNullSafe(marker))
    )


def answer_completeness(survey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of respondents who answered each survey question.

    A cell is answered when it is not null and its trimmed text is neither
    empty nor the position's own missing marker from the catalog. Each row
    emits its cells with their positions (one generator step inside the scan
    stage), the catalog's markers are joined by position (the catalog has one
    row per position, so Spark broadcasts it), and the counts are aggregated
    per position with partial aggregation before the shuffle. The catalog
    drives the output, so every position appears even for an empty survey,
    with a null share.
    """
    rows = survey.where(not_header())
    cells = rows.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in survey.columns])).alias("pos", "cell"))
    markers = catalog.select("pos", "na_text")
    answered = answered_cell(F.col("cell"), F.col("na_text"))
    counts = (
        cells.join(markers, "pos", "left")
        .groupBy("pos")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(answered).alias("answered"))
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    answered_rows = F.coalesce(F.col("answered"), F.lit(0)).cast("bigint")
    return (
        catalog.select("pos", "header", "kind")
        .join(counts, "pos", "left")
        .select(
            "pos",
            "header",
            "kind",
            n_rows.alias("n_rows"),
            answered_rows.alias("answered"),
            F.try_divide(answered_rows.cast("double"), n_rows.cast("double")).alias("share"),
        )
    )


def respondents_by_country_ranked(survey: DataFrame) -> DataFrame:
    """Number of survey rows per trimmed country, largest first, with every country placed.

    Repeated rows count each time, since the survey counts answers, not people.
    """
    country = trim_answer("country")
    rows = survey.where(not_header() & is_answered(country)).select(country.alias("country"))
    return with_global_place(value_counts(rows, "country"), value_order("n", "country"))


def duplicate_respondents(survey: DataFrame) -> DataFrame:
    """Respondent ids that occur on more than one row, with their row and distinct-row counts.

    ``rows`` counts every row of the id; ``distinct_rows`` counts its different
    records, so ``rows > distinct_rows`` marks exact resubmissions and
    ``distinct_rows > 1`` marks ids reused for different answers. Each record
    is reduced to a 96-bit fingerprint (64-bit xxHash and 32-bit Murmur3 of
    every answer interleaved with its null flag, so a value cannot shift
    between positions around nulls), and rows are counted per (id,
    fingerprint) with partial aggregation before the per-id count: the
    shuffle carries fingerprints, not whole records, and a form resubmitted
    many times costs one partial row per task. Two different records of one
    id would have to collide in all 96 bits to be counted as one.
    """
    rows = survey.where(not_header())
    parts = [part for name in survey.columns for part in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    record = F.struct(F.xxhash64(*parts), F.hash(*parts))
    per_record = rows.groupBy("respondent", record.alias("_record")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_record.groupBy("respondent").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") > 1).select("respondent", "rows", "distinct_rows")
