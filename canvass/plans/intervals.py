"""How certain the mean salaries of the ranked reports are.

A mean of few or very uneven salaries can be far off. Each group's salaries are
therefore drawn anew many times, as many as there are and with repeats, and the
middle 95 % of the means of these draws is the interval.

Salaries are counted first, so the work grows with the different salaries, not
with the respondents. A group with many different ones is split into parts: the
draws are dealt to the parts, then to the salaries within each part. Both steps
follow the same chances as drawing one salary after the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from canvass.functions.answers import is_answered, trim_answer
from canvass.functions.numbers import exact_total, to_exact_number
from canvass.layout import UNITED_STATES
from canvass.plans.survey import not_header, salary_answered
from canvass.session import checkpointed

DRAWS = 4_000
OUTSIDE = 0.025
VALUES_PER_PART = 1_000


def counted_salaries(survey: DataFrame) -> DataFrame:
    """Every different salary behind the two ranked reports with its count: (group, value, n).

    ``group`` names the report and the answer; a United States row counts for both reports.
    """
    country, paid = trim_answer("country"), not_header() & salary_answered()
    groups = F.array(
        F.when(is_answered(country), F.struct(F.lit("country").alias("report"), country.alias("answer"))),
        F.when(country == F.lit(UNITED_STATES), F.struct(F.lit("us_education").alias("report"), trim_answer("education").alias("answer"))))
    value = F.when(paid, to_exact_number("salary")).alias("value")
    rows = survey.where(paid).select(F.explode(F.array_compact(groups)).alias("group"), value)
    return rows.groupBy("group", "value").agg(F.count("*").alias("n"))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def draws_per_part(seed: pd.Series, sizes: pd.Series, draws: pd.Series) -> pd.Series:
    """For each part of a group, how many of its salaries every draw holds."""
    return pd.Series([_random(s).multinomial(int(own.sum()), own / own.sum(), n).T.tolist() for s, own, n in zip(seed, sizes, draws)])


@F.pandas_udf(ArrayType(DoubleType()))
def sums_of_draws(seed: pd.Series, taken: pd.Series, distances: pd.Series, sizes: pd.Series) -> pd.Series:
    """For every draw, the sum of the distances of the salaries that it takes from one part."""
    return pd.Series([_random(s).multinomial(n, own / own.sum()) @ d for s, n, d, own in zip(seed, taken, distances, sizes)])


def _random(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed & (2**63 - 1))


def salary_intervals(survey: DataFrame, min_count: int = 10, draws: int = DRAWS, values_per_part: int = VALUES_PER_PART) -> DataFrame:
    """95 % intervals of the mean salaries per country and per United States education level.

    Returns (report, answer, n, avg_salary, low, high) for every group of the ranked reports. Sums of a draw are taken from the
    group's most frequent salary, so that a draw of only that salary has exactly that mean. The same
    salaries always give the same interval.
    """
    counted = checkpointed(counted_salaries(survey))
    salary = F.coalesce(F.col("value.exact").cast("double"), F.col("value.rest"))
    weighted = F.struct((F.col("value.exact") * F.col("n")).cast("decimal(38,6)").alias("exact"), (F.col("value.rest") * F.col("n")).alias("rest"))
    groups = checkpointed(counted.groupBy("group").agg(
        F.sum("n").alias("size"), exact_total(weighted).alias("total"), F.count("*").alias("n_values"),
        F.max(F.struct("n", salary.alias("salary")))["salary"].alias("centre")).where(F.col("size") >= min_count))

    part = F.pmod(F.xxhash64(salary), F.ceil(F.col("n_values") / values_per_part)).alias("part")
    values = counted.join(groups, "group").select("group", part, (salary - F.col("centre")).alias("distance"), "n")
    parts = checkpointed(values.groupBy("group", "part").agg(F.sum("n").alias("size"), F.sort_array(F.collect_list(F.struct("distance", "n"))).alias("own")))
    dealt = parts.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts"))
    dealt = dealt.withColumn("taken", draws_per_part(F.xxhash64("group"), "parts.size", F.lit(draws)))
    dealt = dealt.select("group", F.explode(F.arrays_zip(F.col("parts.part").alias("part"), "taken")).alias("dealt")).select("group", "dealt.*")
    sums = parts.join(dealt, ["group", "part"]).select("group", F.posexplode(
        sums_of_draws(F.xxhash64("group", "part"), "taken", "own.distance", "own.n")).alias("draw", "distance"))
    means = sums.groupBy("group", "draw").agg(F.sum("distance").alias("distance")).groupBy("group").agg(F.sort_array(F.collect_list("distance")).alias("distances"))

    outside, mean = int(draws * OUTSIDE), F.col("total") / F.col("size")

    def bound(place: int):
        return F.when(F.col("n_values") == 1, mean).otherwise(F.col("centre") + F.get("distances", F.lit(place)) / F.col("size"))

    return groups.join(means, "group").select(
        "group.report", "group.answer", F.col("size").alias("n"), mean.alias("avg_salary"),
        bound(outside - 1).alias("low"), bound(draws - outside).alias("high"))
