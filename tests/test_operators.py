"""Row and ordering operators on small rows that the tests build, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from canvass.operators import (
    category_share,
    count_matching,
    drop_header_rows,
    drop_missing,
    explode_answers,
    filter_cohort,
    group_mean,
    key_order,
    min_group_size,
    select_positions,
    top_k,
    top_k_per_group,
    value_counts,
    value_order,
    with_global_place,
)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_filter_cohort_is_exact(spark):
    df = frame(spark, [("Professional developer",), (" Professional developer",), ("professional developer",), (None,)], "p string")
    assert [r.p for r in filter_cohort(df, "p", "Professional developer").collect()] == ["Professional developer"]


def test_drop_missing_does_not_trim(spark):
    df = frame(spark, [(1, "x", "1"), (2, "NA", "1"), (3, " NA", "1"), (4, "", "1"), (5, None, "1"), (6, "x", "NA")], "i int, a string, b string")
    assert sorted(r.i for r in drop_missing(df, ["a", "b"]).collect()) == [1, 3]


def test_drop_header_rows_keeps_nulls(spark):
    df = frame(spark, [(1, "Salary", "x"), (2, None, None), (3, "1", "HighestEducationParents"), (4, "salary", "x")], "i int, s string, p string")
    assert sorted(r.i for r in drop_header_rows(df, {"s": "Salary", "p": "HighestEducationParents"}).collect()) == [2, 4]


def test_select_positions_keeps_every_row(spark):
    df = frame(spark, [("a", "b", "c"), (None, None, None)], "x string, y string, z string")
    out = select_positions(df, {"first": 0, "last": 2})
    assert out.columns == ["first", "last"] and [tuple(r) for r in out.collect()] == [("a", "c"), (None, None)]


def test_explode_answers_keeps_repeats_and_skips_missing_cells(spark):
    df = frame(spark, [(1, "Java;Java"), (2, "NA"), (3, None), (4, ""), (5, " NA "), (6, ";a;;")], "i int, l string")
    got = sorted((r.i, r.item) for r in explode_answers(df, "l", "item", keep=["i"]).collect())
    assert got == [(1, "Java"), (1, "Java"), (5, "NA"), (6, "a")]


def test_counts_shares_and_empty_input(spark):
    df = frame(spark, [("United States",), ("united states",), (None,), ("United States",)], "c string")
    assert tuple(count_matching(df, F.col("c") == "United States").first()) == (4, 2)
    assert [tuple(r) for r in category_share(df, "c", ["United States"], "US share").collect()] == [("US share", 0.5)]
    assert category_share(df.where("false"), "c", ["United States"], "US share").collect() == []
    assert sorted((r.c or "", r.n) for r in value_counts(df, "c").collect()) == [("", 1), ("United States", 2), ("united states", 1)]


def test_group_mean_is_a_true_mean_and_min_size_counts_after_filters(spark):
    rows = [("a", v) for v in (10.0, 20.0, 30.0, 100.0)] + [("b", 1.0), ("b", None)]
    means = {r.k: (r.n, r.total, r.mean) for r in group_mean(frame(spark, rows, "k string, v double").repartition(3), "k", "v").collect()}
    assert means == {"a": (4, 160.0, 40.0), "b": (1, 1.0, 1.0)}
    sized = min_group_size(group_mean(frame(spark, rows, "k string, v double"), "k", "v"), "n", 2)
    assert [r.k for r in sized.collect()] == ["a"]


def test_orders_break_ties_by_key_and_place_nulls(spark):
    df = frame(spark, [("b", 2), ("a", 2), (None, 2), ("c", 5), ("B", 2)], "k string, n int")
    assert [r.k for r in top_k(df, "n", "k", 3).collect()] == ["c", "B", "a"]
    placed = [(r.k, r.place) for r in with_global_place(df, value_order("n", "k")).collect()]
    assert placed == [("c", 1), ("B", 2), ("a", 3), ("b", 4), (None, 5)]
    keyed = [r.k for r in with_global_place(df, key_order("k")).collect()]
    assert keyed == [None, "B", "a", "b", "c"]


def test_key_order_is_byte_wise(spark):
    df = frame(spark, [("Secondary school ",), ("Secondary school",), ("secondary school",), ("École",)], "k string")
    assert [r.k for r in df.orderBy(*key_order("k")).collect()] == ["Secondary school", "Secondary school ", "secondary school", "École"]


def test_top_k_per_group(spark):
    rows = [("x", f"i{j}", j) for j in range(8)] + [("y", "only", 1)]
    got = sorted((r.g, r.i, r.place) for r in top_k_per_group(frame(spark, rows, "g string, i string, n int"), "g", value_order("n", "i"), 2).collect())
    assert got == [("x", "i6", 2), ("x", "i7", 1), ("y", "only", 1)]
