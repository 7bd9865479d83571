"""Column functions on small rows that the tests build, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.functions import answer_items, double_text, format_value, in_category, split_answers, to_number, trim_answer
from canvass.layout import COMPUTING_MAJORS


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    rows = one_column(spark, values, dtype).select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_trim_answer_strips_control_characters_only(spark):
    values = ["\t United States \n", "\x00x\x1f", "   ", None, " x ", "a b"]
    assert evaluate(spark, values, trim_answer) == ["United States", "x", "", None, " x ", "a b"]


def test_split_answers_edge_cases(spark):
    values = ["a; b", "a;a", "a;", "a;;", ";", "NA;a", "a;;b", ";a", "", None, "Java; Java;", " NA "]
    expected = [["a", "b"], ["a", "a"], ["a"], ["a"], [], ["NA", "a"], ["a", "b"], ["a"], [], None, ["Java", "Java"], ["NA"]]
    assert evaluate(spark, values, split_answers) == expected


def test_answer_items_skip_missing_cells_before_trimming(spark):
    values = ["NA", "", None, " NA ", "NA;Vim", "Vim"]
    assert evaluate(spark, values, answer_items) == [[], [], [], ["NA"], ["NA", "Vim"], ["Vim"]]


def test_in_category_is_never_null(spark):
    values = [COMPUTING_MAJORS[0], " " + COMPUTING_MAJORS[0], None, "NA", COMPUTING_MAJORS[3]]
    assert evaluate(spark, values, lambda c: in_category(c, COMPUTING_MAJORS)) == [True, False, False, False, True]


def test_to_number_reads_decimals_and_missing_markers(spark):
    values = [" 85000 ", "85e3", "40000.5", "61234.75", "NA", " NA", "", None, "+5", ".5", "1E2", "\t7\n"]
    expected = [85000.0, 85000.0, 40000.5, 61234.75, None, None, None, None, 5.0, 0.5, 100.0, 7.0]
    assert evaluate(spark, values, to_number) == expected


@pytest.mark.parametrize("bad", ["abc", "1,000", "$85k", "12.5.1", "inf", "NaN", "1e5d"])
def test_to_number_fails_on_other_text(spark, bad):
    with pytest.raises(Exception, match="not a decimal number"):
        evaluate(spark, ["1", bad], to_number)


def test_double_text_known_forms():
    assert double_text(50000.0) == "50000.0"
    assert double_text(88965.5172413793) == "88965.5172413793"
    assert double_text(1e7) == "1.0E7"
    assert double_text(5e-4) == "5.0E-4"
    assert double_text(0.001) == "0.001"
    assert double_text(9999999.5) == "9999999.5"
    assert double_text(8.41e21) == "8.41E21"
    assert double_text(-2.5) == "-2.5"
    assert double_text(float("nan")) == "NaN"


def test_format_value_matches_shortest_round_trip(spark):
    import random
    import struct

    random.seed(7)
    values = [1e7, 5e-4, 0.1 + 0.2, 8.41e21, -0.0, 0.0, 1.7976931348623157e308, 5e-324, 123456.789, None, float("nan")]
    values += [struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0] for _ in range(300)]
    values += [round(random.uniform(0, 1e6), random.randint(0, 4)) for _ in range(300)]
    got = evaluate(spark, values, format_value, "double")
    assert got == [None if v is None else double_text(v) for v in values]
    for v, text in zip(values, got):
        if v is not None and v == v:
            assert float(text) == v


def test_answered_cell_with_and_without_padding(spark):
    from canvass.plans.quality import answered_cell

    values = ["x", " NA", "NA", "\tNA\n", "", "  ", None, " x", "long text " * 500, "N A"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.a for r in rows.select("i", answered_cell(F.col("v"), F.lit("NA")).alias("a")).orderBy("i").collect()]
    assert got == [True, False, False, False, False, False, False, True, True, True]
    no_marker = [r.a for r in rows.select("i", answered_cell(F.col("v"), F.lit(None).cast("string")).alias("a")).orderBy("i").collect()]
    assert no_marker == [True, True, True, True, False, False, False, True, True, True]
