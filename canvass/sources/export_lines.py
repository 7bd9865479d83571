"""Raw survey export files, one row per text line, parsed into the survey layout.

An export line is a comma-separated record in survey position order. A field
that begins with a double quote ends at the next quote not followed by
another quote; its value is the text between, with doubled quotes read as
one, and commas inside are kept. Unquoted fields are taken verbatim.

Parsing is one JVM regular expression per line (a comma, then either a quoted
field or a run of non-commas), so it runs inside the scan stage with no
Python and no shuffle. Every field is kept as text: the positional all-text
schema of the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.answers import trim_answer
from canvass.functions.numbers import is_decimal_text
from canvass.layout import HEADER_TEXTS, MIN_ANALYSIS_FIELDS, NA, POSITIONS, RESPONDENT_HEADER

# One field: a comma, then a quoted field (doubled quotes inside) or a run of non-commas.
# The quoted form never gives characters back, so that long fields do not
# recurse once per doubled quote in the JVM's regular-expression engine.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# The wave number of an export file, from the ``wave-WW`` segment of its path.
WAVE_PATTERN = r"wave-([0-9]+)"

# Reasons a line cannot feed the survey analyses, in the order they are checked.
REASONS = ("blank", "short", "bad_salary")

# Columns of a parsed export line.
PARSED_COLUMNS = ["line_id", "file_name", "line_no", "n_fields", "fields", *POSITIONS.keys()]


def _unquote(field: Column) -> Column:
    """The value of one raw field: quoted fields lose their quotes and read doubled quotes as one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """All fields of a comma-separated line, in order, unquoted. An empty line gives one empty field."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def parse_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields``, ``n_fields`` and the named survey answers to every line.

    Named answers are null when the line has too few fields; fields past the
    layout appear only in ``fields``.

    The fields are exploded from an array that holds just them: Spark would otherwise
    copy the split into every later filter and answer, and split each line many times.
    """
    parsed = lines.select("*", F.explode(F.array(split_fields(F.col(line)))).alias("fields"))
    parsed = parsed.withColumn("n_fields", F.size("fields"))
    return parsed.select("*", *[F.get(F.col("fields"), pos).alias(name) for name, pos in POSITIONS.items()])


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line, header and repeated lines included, each as its own row."""
    return parse_fields(lines.where(F.col("line") != F.lit(""))).select(*PARSED_COLUMNS)


def failure_reason(n_fields: Column, salary: Column, line: Column) -> Column:
    """The first failing check of a line, or null when it passes.

    ``blank``: empty text. ``short``: fewer fields than the salary position
    needs. ``bad_salary``: the trimmed salary is not empty, not the missing
    marker, not the header text and not a decimal number.
    """
    text = trim_answer(salary)
    allowed = text.isNull() | text.isin("", NA, HEADER_TEXTS["salary"]) | is_decimal_text(text)
    return (
        F.when(line == F.lit(""), F.lit("blank"))
        .when(n_fields < F.lit(MIN_ANALYSIS_FIELDS), F.lit("short"))
        .when(~allowed, F.lit("bad_salary"))
    )


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed, with ``reason`` (null for lines that pass) and the file's ``wave``."""
    parsed = parse_fields(lines)
    return parsed.withColumn("reason", failure_reason(F.col("n_fields"), F.col("salary"), F.col("line"))).withColumn(
        "wave", wave_of(F.col("file_name"))
    )


def passing_rows(checked: DataFrame) -> DataFrame:
    """Lines that can feed the analyses: not blank, not short, with a readable salary."""
    return checked.where(F.col("reason").isNull())


def failing_lines(checked: DataFrame) -> DataFrame:
    """Lines that cannot feed the analyses, with the reason of each."""
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def is_header_line() -> Column:
    """A header line: its first field holds the respondent header text exactly."""
    return F.col("respondent").eqNullSafe(F.lit(RESPONDENT_HEADER))


def wave_of(file_name: Column) -> Column:
    """The survey week a file belongs to, from the ``wave-WW`` segment of its path; null without one."""
    return F.regexp_extract(file_name, WAVE_PATTERN, 1).try_cast("int")


def lines_of_files(files: DataFrame) -> DataFrame:
    """Export lines from whole export files: (line_id, file_name, line_no, landed_at, line).

    ``files`` holds one row per file: ``value`` (the file's text), ``file_name``
    and ``landed_at``. Lines end at ``\n`` (an ``\r`` before it is dropped);
    a final line break does not start another line. ``line_id`` is a 64-bit
    fingerprint of (file_name, line_no), stable across reruns. Each file is
    split in one task, so this suits export files of bounded size.
    """
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    pieces = F.when(F.col("value") == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n", -1))
    numbered = files.select("file_name", "landed_at", F.posexplode(pieces).alias("index", "line"))
    return numbered.select(
        F.xxhash64("file_name", (F.col("index") + 1).cast("bigint")).alias("line_id"),
        "file_name",
        (F.col("index") + F.lit(1)).cast("bigint").alias("line_no"),
        "landed_at",
        "line",
    )


def numbered_lines(spark: SparkSession, path: str, nested: bool = False) -> DataFrame:
    """Lines of text files of any size with their 1-based number: (file_name, line_no, landed_at, line).

    Large files are read in several splits. Within a split the row ids go up one
    by one, so a line's number is its distance from the first row of the split
    plus the lines of the file's earlier splits. Lines end at a line feed; a
    carriage return before it is dropped. ``nested`` reads the files of all folders below ``path``.
    """
    rows = spark.read.option("lineSep", "\n").option("recursiveFileLookup", nested).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines")).select(
        "file_name", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("row") - F.col("first") + 1
    return rows.join(splits, ["file_name", "split"]).select("file_name", number.alias("line_no"), "landed_at", "line")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV export files (a folder or glob) as export lines with their line numbers.

    ``landed_at`` is each file's modification time, and ``line_id`` a 64-bit
    fingerprint of (file_name, line_no).
    """
    return numbered_lines(spark, path).select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "landed_at", "line")
