"""Properties: order, places, invariance under partitioning, and text round trips."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from canvass.operators.order import order_by_value, top_k, value_order, with_global_place
from canvass.plans import survey
from canvass.sources.results import publish, read_result_files, write_result
from canvass.sources.tables import read_responses


def test_global_place_equals_single_window_numbering(spark):
    rows = [(f"k{i % 37}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, n int").groupBy("k").agg(F.sum("n").alias("n")).repartition(5)
    placed = {(r.k, r.place) for r in with_global_place(df, value_order("n", "k")).collect()}
    window = Window.orderBy(*value_order("n", "k"))
    expected = {(r.k, r.place) for r in df.withColumn("place", F.row_number().over(window)).collect()}
    assert placed == expected


def test_global_place_keeps_sorted_order(spark):
    df = spark.createDataFrame([(str(i), i % 11) for i in range(200)], "k string, n int").repartition(4)
    places = [r.place for r in with_global_place(df, value_order("n", "k")).collect()]
    assert places == list(range(1, 201))


def test_top_k_is_a_prefix_of_the_full_order(spark, data_dir):
    counts = read_responses(spark, f"{data_dir}/sf0.01").groupBy("education").count()
    full = [tuple(r) for r in order_by_value(counts, "count", "education").collect()]
    assert [tuple(r) for r in top_k(counts, "count", "education", 4).collect()] == full[:4]


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    responses = read_responses(spark, f"{data_dir}/odd")
    for report in (survey.top_languages, survey.salary_by_country_ranked, survey.salary_by_country):
        one = [tuple(r) for r in report(responses.coalesce(1)).collect()]
        many = [tuple(r) for r in report(responses.repartition(7)).collect()]
        assert one == many


def test_written_result_round_trips_and_replaces(spark, scratch):
    path = os.path.join(scratch, "round-trip")
    # Made-up labels with commas, underscores and a null key.
    df = spark.createDataFrame(
        [("Korea, South", 1e7), ("A_B", 5e-4), ("Plain", 88965.5172413793), (None, 50000.0)], "k string, v double"
    )
    saved = publish(df, path, "k", "v")
    with pytest.raises(Exception):
        write_result(df, path, "k", "v")
    assert saved.count() == 4
    back = read_result_files(spark, path).collect()
    assert [(r.label, r.measure) for r in back] == [("Korea, South", 1e7), ("A_B", 5e-4), ("Plain", 88965.5172413793), ("", 50000.0)]
    lines = [line.rstrip("\n") for f in sorted(os.listdir(path)) if f.startswith("part-") for line in open(os.path.join(path, f))]
    assert lines == ["Korea, South\t1.0E7", "A_B\t5.0E-4", "Plain\t88965.5172413793", "\t50000.0"]
    write_result(df.limit(1), path, "k", "v", mode="overwrite")
    assert read_result_files(spark, path).count() == 1
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_distributed_place_in_group_equals_window_numbering(spark):
    from canvass.operators.order import with_distributed_place_in_group

    # One hot group holding most rows, many small groups and a null group.
    rows = [("hot", f"k{i}", (i * 37) % 101) for i in range(3000)]
    rows += [(f"g{i % 50}", f"k{i}", i % 7) for i in range(400)]
    rows += [(None, f"k{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k string, n int").repartition(6)
    order = [F.desc("n"), F.asc("k")]
    got = {(r.g, r.k, r.place) for r in with_distributed_place_in_group(df, "g", order).collect()}
    window = Window.partitionBy("g").orderBy(*order)
    expected = {(r.g, r.k, r.place) for r in df.withColumn("place", F.row_number().over(window)).collect()}
    assert got == expected


def test_distributed_total_in_group_equals_window_sums(spark):
    from canvass.operators.order import with_distributed_total_in_group

    rows = [("hot", i, (i * 37) % 101) for i in range(3000)] + [(f"g{i % 50}", i, i % 7) for i in range(400)] + [(None, i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k int, n int").repartition(6)
    got = {tuple(r) for r in with_distributed_total_in_group(df, "g", [F.desc("k")], "n").select("g", "k", "total").collect()}
    window = Window.partitionBy("g").orderBy(F.desc("k"))
    assert got == {tuple(r) for r in df.select("g", "k", F.sum("n").over(window)).collect()}
