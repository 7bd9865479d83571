"""Parsing and checking raw export lines built by the tests (all values made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from canvass.layout import RECORD_WIDTH
from canvass.sources.export_lines import check_export_lines, failure_reason, is_header_line, passing_rows, split_fields, wave_of


def fields_of(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    return [r.f for r in df.select("i", split_fields("line").alias("f")).orderBy("i").collect()]


def test_split_fields_quotes_commas_and_empties(spark):
    lines = ['a,,b', '"x,y",z', ',a', 'a,', '"a ""q"", b",c', '""', 'plain text', '"unterminated,x']
    expected = [
        ["a", "", "b"],
        ["x,y", "z"],
        ["", "a"],
        ["a", ""],
        ['a "q", b', "c"],
        [""],
        ["plain text"],
        ['"unterminated', "x"],
    ]
    assert fields_of(spark, lines) == expected


def test_split_fields_long_quoted_field(spark):
    text = "word, " * 5000
    assert fields_of(spark, [f'1,"{text}",2']) == [["1", text, "2"]]


def record(salary: str, width: int = RECORD_WIDTH) -> str:
    cells = ["NA"] * width
    cells[0] = "17"
    if width > 152:
        cells[152] = salary
    return ",".join(cells)


def test_failure_reasons_in_order(spark):
    lines = [
        ("", None),
        (record("85000", 40), "short"),
        (record('"1,000"'), "bad_salary"),
        (record("abc"), "bad_salary"),
        (record("$85k"), "bad_salary"),
        (record(" 85000 "), None),
        (record("40000.5"), None),
        (record("85e3"), None),
        (record("NA"), None),
        (record(""), None),
        (record("Salary"), None),
        (record("1", 160), None),
        (record("1", 153), None),
    ]
    lines[0] = ("", "blank")
    df = spark.createDataFrame(
        [(i, "exports/wave-03/part-1.csv", i + 1, line) for i, (line, _) in enumerate(lines)],
        "line_id long, file_name string, line_no long, line string",
    )
    checked = check_export_lines(df).orderBy("line_id").collect()
    assert [r.reason for r in checked] == [reason for _, reason in lines]
    assert {r.wave for r in checked} == {3}


def test_wave_of_path(spark):
    df = spark.createDataFrame([("exports/wave-07/part-000-00003.csv",), ("exports/wave-11/x.csv",)], "f string")
    assert [r.w for r in df.select(wave_of(F.col("f")).alias("w")).collect()] == [7, 11]


def test_failure_reason_null_salary_on_long_line(spark):
    df = spark.createDataFrame([(200, None, "x")], "n int, s string, line string")
    assert df.select(failure_reason(F.col("n"), F.col("s"), F.col("line")).alias("r")).first().r is None


def test_read_export_files_numbers_lines(spark, scratch):
    import os

    from canvass.sources.export_lines import read_export_files

    folder = os.path.join(scratch, "raw-export", "wave-02")
    os.makedirs(folder)
    # Made-up export text: CRLF endings, a blank line, a quoted comma, no final line break.
    with open(os.path.join(folder, "part-1.csv"), "w", newline="") as out:
        out.write('Respondent,Country\r\n1,"Korea, South"\r\n\r\n2,Ularia')
    with open(os.path.join(folder, "part-2.csv"), "w") as out:
        out.write("3,Sildia\n")
    with open(os.path.join(folder, "part-3.csv"), "w") as out:
        out.write("")
    rows = read_export_files(spark, os.path.join(scratch, "raw-export", "*", "*.csv")).collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == [
        ("part-1.csv", 1, "Respondent,Country"),
        ("part-1.csv", 2, '1,"Korea, South"'),
        ("part-1.csv", 3, ""),
        ("part-1.csv", 4, "2,Ularia"),
        ("part-2.csv", 1, "3,Sildia"),
    ]
    assert len({r.line_id for r in rows}) == len(rows)
    assert all(r.landed_at is not None for r in rows)


def test_hard_lines_and_numbers(spark):
    from pyspark.sql import functions as F

    from canvass.functions.numbers import exact_total, is_decimal_text, to_exact_number
    from canvass.sources.export_lines import lines_of_files, split_fields, wave_of

    quotes = '"' + '""' * 100_000 + '",b'
    rows = spark.createDataFrame([(quotes,)], "line string").select(split_fields("line").alias("f")).first().f
    assert rows == ['"' * 100_000, "b"]
    texts = spark.createDataFrame([("85000\u2028",), ("85000",), ("85000\n",)], "t string")
    assert [r[0] for r in texts.select(is_decimal_text("t")).collect()] == [False, True, False]
    files = spark.createDataFrame([("x\n\n", "exports/other/a.csv", None)], "value string, file_name string, landed_at timestamp")
    assert [r.line for r in lines_of_files(files).collect()] == ["x", ""]
    assert files.select(wave_of(F.col("file_name"))).first()[0] is None
    for values, total in ((["1e33"], 1e33), (["5e-7"], 5e-7), (["0.1", "0.2", "NA"], 0.3), (["NA"], None)):
        numbers = spark.createDataFrame([(v,) for v in values], "t string").select(to_exact_number("t").alias("n"))
        assert numbers.agg(exact_total(F.col("n"))).first()[0] == total


def test_each_line_is_split_once_also_after_filters(spark):
    lines = spark.createDataFrame([(1, "a/wave-01/b.csv", 1, "x,y")], "line_id long, file_name string, line_no long, line string")
    plan = passing_rows(check_export_lines(lines)).where(~is_header_line()).select("country", "salary")
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
