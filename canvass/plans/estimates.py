"""Making up for respondents who leave out their salary: weights for those who gave one, and estimates for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, is_answered, trim_answer
from canvass.functions.numbers import exact_total, to_exact_number
from canvass.layout import NA
from canvass.plans.survey import not_header, salary_answered
from canvass.session import checkpointed

WEIGHTED_BY = ("country", "education", "professional")
OTHER = "Other"
TOLERANCE = 1e-7
SWEEPS_PER_JOB = 4
MOST_JOBS = 50
# Rows that the overall median counts for when a group's median is formed. Salaries within a
# group spread about 14 times as far as the groups lie apart; the square of that is this weight.
PRIOR_ROWS = 200
# Survey rows that one task holds together when salaries are estimated.
ROWS_PER_TASK = 50_000
# Different answers up to which every task gets all of them.
MOST_LOOKED_UP = 100_000


def survey_weights(survey: DataFrame, min_count: int = 10, most_jobs: int = MOST_JOBS) -> DataFrame:
    """Weights that make the rows with a salary represent all rows by country, education and developer status.

    Rows are first counted per combination of the three answers. The weights
    are then scaled to the total of every country, every education level and every
    status in turn, until all totals hold at once. If they do not hold together
    after ``most_jobs`` jobs of a few turns each, the job fails.
    """
    def value(name: str) -> Column:
        text = trim_answer(name)
        return F.when(is_answered(text), text).otherwise(NA)

    rows = survey.where(not_header()).select(*[value(name).alias(name) for name in WEIGHTED_BY], salary_answered().alias("paid"))
    cells = checkpointed(rows.groupBy(*WEIGHTED_BY).agg(F.count("*").alias("n"), F.count_if("paid").alias("n_salaries")))
    for name in WEIGHTED_BY:
        frequent = cells.groupBy(name).agg(F.sum("n_salaries").alias("_paid"))
        kept = F.when(F.col("_paid") < min_count, OTHER).otherwise(F.col(name))
        cells = cells.join(frequent, name).withColumn(name, kept).drop("_paid")
    cells = checkpointed(cells.groupBy(*WEIGHTED_BY).agg(F.sum("n").alias("n"), F.sum("n_salaries").alias("n_salaries")))
    for name in WEIGHTED_BY:
        paid = cells.groupBy(name).agg(F.sum("n_salaries").alias("_paid")).where("_paid > 0")
        cells = cells.join(paid, name, "left_semi")
    for name in WEIGHTED_BY:
        cells = cells.withColumn(f"all_{name}", F.sum("n").over(Window.partitionBy(name)))
    cells = cells.where("n_salaries > 0").withColumn("weight", F.lit(1.0))

    def missing_factor(name: str) -> Column:
        return F.col(f"all_{name}") / F.sum(F.col("weight") * F.col("n_salaries")).over(Window.partitionBy(name))

    for _ in range(most_jobs):
        for _ in range(SWEEPS_PER_JOB):
            for name in WEIGHTED_BY:
                cells = cells.withColumn("weight", F.col("weight") * missing_factor(name))
        cells = checkpointed(cells)
        # The last answer's totals hold after every sweep.
        gaps = cells.select(*[F.abs(missing_factor(name) - 1).alias(name) for name in WEIGHTED_BY])
        if (gaps.agg(F.max(F.greatest(*WEIGHTED_BY))).first()[0] or 0.0) <= TOLERANCE:
            return cells.select(*WEIGHTED_BY, "n_salaries", "weight")
    raise ValueError("no weights meet the totals of country, education and developer status together")


def salary_estimates(survey: DataFrame) -> DataFrame:
    """An estimate of every respondent's salary from country, education, developer status and languages.

    Respondents are dealt to two halves by the hash of their id, and each half
    is estimated from the salaries of the other, so nobody's own salary plays a part. The
    estimate starts from the median salary and is moved by how far the median
    of each of the respondent's answers lies from it; answers that few gave move it
    less. Where the other half holds no salary, another respondent's is taken.

    Rows are dealt to tasks by respondent, and their number sets the number of
    tasks, so a larger survey takes more tasks and not more memory in each.
    """
    used = not_header() & salary_answered()
    answers = F.struct("country", "education", "professional", "languages")
    rows = survey.where(not_header()).select("respondent", answers.alias("answers"), F.when(used, to_exact_number("salary")).alias("value"))
    tasks = survey.count() // ROWS_PER_TASK + 1
    people = rows.repartition(tasks, "respondent").groupBy("respondent").agg(
        F.max("answers").alias("answers"), (exact_total(F.col("value")) / F.count("value")).alias("salary"))
    half = F.pmod(F.xxhash64("respondent"), F.lit(2))
    people = checkpointed(people.select("respondent", "salary", "answers", half.alias("half")))

    def fact(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("question"), value.alias("answer"))

    single = [fact(name, F.coalesce(trim_answer(f"answers.{name}"), F.lit(""))) for name in WEIGHTED_BY]
    languages = F.transform(F.array_distinct(answer_items(F.col("answers.languages"))), lambda item: fact("languages", item))
    facts = F.concat(F.array(*single), languages)

    paid = people.where("salary > 0").withColumn("log", F.log("salary")).withColumn("half", 1 - F.col("half"))
    overall = checkpointed(paid.groupBy("half").agg(F.percentile_approx("log", 0.5).alias("middle")))
    groups = paid.select("half", "log", F.explode(facts).alias("fact")).groupBy("half", "fact").agg(
        F.count("*").alias("n"), F.percentile_approx("log", 0.5).alias("median"))
    moves = checkpointed(groups.join(overall, "half").select(
        "half", "fact", ((F.col("median") - F.col("middle")) * F.col("n") / (F.col("n") + PRIOR_ROWS)).alias("move")))
    # Different answers are few, so every task can look them up; otherwise they are joined by a shuffle.
    if moves.count() <= MOST_LOOKED_UP:
        moves = F.broadcast(moves)

    def mean_move(question: str) -> Column:
        return F.coalesce(F.avg(F.when(F.col("fact.question") == question, F.col("move"))), F.lit(0.0))

    told = people.select("respondent", "salary", "half", F.explode(facts).alias("fact")).join(moves, ["half", "fact"], "left")
    moved = told.repartition(tasks, "respondent").groupBy("respondent", "salary", "half").agg(
        sum(mean_move(question) for question in (*WEIGHTED_BY, "languages")).alias("move"))
    others = people.where("salary > 0").orderBy("respondent").limit(2).agg(F.array_sort(F.collect_list(F.struct("respondent", "salary"))).alias("others"))
    another = F.get(F.filter("others", lambda o: o["respondent"] != F.col("respondent")), 0)["salary"]
    estimate = F.exp(F.col("middle") + F.col("move"))
    return moved.join(overall, "half", "left").join(F.broadcast(others)).select(
        "respondent", "salary", F.coalesce(estimate, another).alias("estimate"))
