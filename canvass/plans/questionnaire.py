"""Reports over all choice questions of the survey: answers, what pay depends on, and tools used together.

The question catalog has one row per survey position, so it is read on the
driver to pick the columns of the scan; long free-text answers are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.answers import answer_items, is_answered, trim_answer
from canvass.functions.numbers import to_number
from canvass.operators.order import value_order, with_distributed_place_in_group
from canvass.plans.survey import not_header, salary_answered
from canvass.session import checkpointed


def question_cells(survey: DataFrame, catalog: DataFrame, kind: str) -> Column:
    """The cells of all questions of one kind, as an array of (pos, cell)."""
    known = catalog.where((F.col("kind") == kind) & F.col("pos").between(0, len(survey.columns) - 1))
    places = sorted(row.pos for row in known.select("pos").distinct().collect())
    cells = [F.struct(F.lit(pos).alias("pos"), F.col(f"`{survey.columns[pos]}`").cast("string").alias("cell")) for pos in places]
    return F.array(*cells).cast("array<struct<pos:int,cell:string>>")


def survey_topline(survey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every answer to every choice question with its count, its share of the answering rows and its place.

    Single-choice answers are trimmed cells. An item that a multi-select cell
    repeats counts once; each such cell also counts as one row without an
    answer text, which gives the number of answering rows in the same pass.
    Equal cells are counted first, so each different one is trimmed or split once.
    """
    rows = survey.where(not_header())

    def counted_cells(kind: str) -> DataFrame:
        cells = rows.select(F.explode(question_cells(survey, catalog, kind)).alias("q")).select("q.pos", "q.cell")
        return cells.where(is_answered("cell")).groupBy("pos", "cell").agg(F.count("*").alias("n"))

    single = counted_cells("single").select("pos", trim_answer("cell").alias("answer"), "n").where(is_answered("answer"))
    single = single.groupBy("pos", "answer").agg(F.sum("n").alias("n_rows"))
    items = counted_cells("multi").select("pos", F.array_distinct(answer_items(F.col("cell"))).alias("items"), "n").where(F.size("items") > 0)
    named = F.explode(F.concat(F.array(F.lit(None).cast("string")), "items")).alias("answer")
    counts = checkpointed(single.unionByName(items.select("pos", named, "n").groupBy("pos", "answer").agg(F.sum("n").alias("n_rows"))))

    all_rows = F.coalesce(F.max(F.when(F.col("answer").isNull(), F.col("n_rows"))), F.sum("n_rows"))
    questions = counts.groupBy("pos").agg(all_rows.alias("answering")).join(catalog.select("pos", "header"), "pos")
    placed = with_distributed_place_in_group(counts.where("answer is not null"), "pos", value_order("n_rows", "answer"))
    return placed.join(questions, "pos").select(
        "pos", "header", "answer", "n_rows", "answering", (F.col("n_rows") / F.col("answering")).alias("share"), "place")


def salary_drivers(survey: DataFrame, catalog: DataFrame, min_count: int = 10) -> DataFrame:
    """Per single-choice question, the share of the salary variance that its answers explain.

    Only answers with at least ``min_count`` salaries count. Every group is
    reduced to its size, mean and variance, and the parts between and within
    groups are added up from those. ``explained`` is null when all salaries are equal.
    """
    used = not_header() & salary_answered()
    rows = survey.where(used).select(F.when(used, to_number("salary")).alias("salary"), F.explode(question_cells(survey, catalog, "single")).alias("q"))
    answers = rows.select("q.pos", trim_answer("q.cell").alias("answer"), "salary").where(is_answered("answer"))
    groups = checkpointed(answers.groupBy("pos", "answer").agg(
        F.count("*").alias("n"), F.avg("salary").alias("mean"), F.var_pop("salary").alias("variance"),
        F.min("salary").alias("least"), F.max("salary").alias("most")).where(F.col("n") >= min_count))
    overall = groups.groupBy("pos").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2)
    within = F.sum(F.col("n") * F.col("variance"))
    explained = F.when(F.min("least") < F.max("most"), between / (between + within))
    drivers = groups.join(overall, "pos").groupBy("pos").agg(
        F.count("*").alias("n_groups"), F.sum("n").alias("n"), explained.alias("explained"))
    return drivers.join(catalog.select("pos", "header"), "pos").select("pos", "header", "n_groups", "n", "explained").orderBy(
        F.desc_nulls_last("explained"), "pos")


def tools_used_together(survey: DataFrame, min_count: int = 10) -> DataFrame:
    """Pairs of languages and IDEs that at least ``min_count`` rows name together, with their lift.

    Lift is how much more often the two are named together than if they were
    independent, among the rows that answer every question the pair comes from.
    Rows emit the pairs of their own few items, counted before the shuffle.
    """
    def tools(question: str) -> Column:
        items = F.array_distinct(answer_items(F.col(question)))
        return F.transform(items, lambda item: F.struct(F.lit(question).alias("question"), item.alias("item")))

    rows = survey.where(not_header()).select(tools("ides").alias("ides"), tools("languages").alias("languages"))
    all_tools = F.array_sort(F.concat("ides", "languages"))

    def pairs_from(a: Column, i: Column) -> Column:
        return F.transform(F.slice(F.col("tools"), i + 2, F.size("tools")), lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = rows.select(all_tools.alias("tools")).select(F.explode(F.flatten(F.transform("tools", pairs_from))).alias("pair"))
    pairs = pairs.groupBy("pair.a", "pair.b").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_count)
    base = F.when(F.col("a.question") == F.col("b.question"), F.col("a.question")).otherwise("both")
    pairs = pairs.select("a", "b", "n_both", base.alias("base"))

    # Each base is a set of rows: those that answer one question, or both. A null tool counts all its rows.
    nobody = F.array(F.lit(None).cast("struct<question:string,item:string>"))
    bases = F.array(*[F.struct(F.lit(name).alias("base"), named.alias("tools")) for name, named in {
        "ides": F.col("ides"), "languages": F.col("languages"),
        "both": F.when((F.size("ides") > 0) & (F.size("languages") > 0), F.concat("ides", "languages")).otherwise(F.array())}.items()])
    named = rows.select(F.explode(bases).alias("b")).where(F.size("b.tools") > 0)
    counts = checkpointed(named.select("b.base", F.explode(F.concat(nobody, "b.tools")).alias("tool")).groupBy("base", "tool").agg(F.count("*").alias("n")))
    first = counts.select("base", F.col("tool").alias("a"), F.col("n").alias("n_a"))
    second = counts.select("base", F.col("tool").alias("b"), F.col("n").alias("n_b"))
    totals = counts.where("tool is null").select("base", F.col("n").alias("n_rows"))
    lift = F.col("n_both").cast("double") * F.col("n_rows") / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(first, ["base", "a"]).join(second, ["base", "b"]).join(totals, "base").select(
        F.col("a.question").alias("question_a"), F.col("a.item").alias("item_a"), F.col("b.question").alias("question_b"),
        F.col("b.item").alias("item_b"), "n_rows", "n_a", "n_b", "n_both", lift.alias("lift"))
