"""Numbers in survey answers: strict decimal parsing and the saved-result text form."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.answers import _col, is_missing, trim_answer
from canvass.layout import DECIMAL_PATTERN, NA


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number: sign, digits, fraction, exponent."""
    return _col(c).rlike(DECIMAL_PATTERN)


def to_number(c: Column | str, na: str = NA) -> Column:
    """Read a numeric answer as a double, with the survey's missing markers as null.

    The text is trimmed first. Null, empty and the missing marker give null;
    a decimal number gives its double; any other text fails the job, because
    a salary that cannot be read means the export is not what the analyses
    expect. Wrap the result in ``F.when(row_is_used, ...)`` when rows that are
    filtered out may carry other text, since Spark does not promise the order
    in which filters and projections are evaluated.
    """
    text = trim_answer(c)
    return (
        F.when(is_missing(text, na), F.lit(None).cast("double"))
        .when(is_decimal_text(text), text.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("not a decimal number: "), F.coalesce(_col(c), F.lit("")))).cast("double"))
    )


# A number for order-free sums: ``exact`` where this decimal type holds it exactly, else ``rest``.
EXACT_SUM_TYPE = "struct<exact:decimal(38,6),rest:double>"
# Sums have 32 whole digits: room for 10^17 numbers of this size.
LARGEST_EXACT = 1e15


def to_exact_number(c: Column | str, na: str = NA) -> Column:
    """Like :func:`to_number`, but for :func:`exact_total`, whose sums do not depend on row order.

    Salaries carry cents, which binary doubles cannot hold exactly, so a
    double sum changes in its last bits with the partitioning. Decimal sums
    are exact and give the same mean on one core or a thousand executors.
    Numbers too large or too fine for the decimal type are kept as doubles.
    """
    text = trim_answer(c)
    return (
        F.when(is_missing(text, na), F.lit(None).cast(EXACT_SUM_TYPE))
        .when(is_decimal_text(text), _exact_or_rest(text))
        .otherwise(F.raise_error(F.concat(F.lit("not a decimal number: "), F.coalesce(_col(c), F.lit("")))).cast(EXACT_SUM_TYPE))
    )


def _exact_or_rest(text: Column) -> Column:
    number, exact = text.cast("double"), text.try_cast("decimal(38,6)")
    fits = F.coalesce((F.abs(number) < LARGEST_EXACT) & (exact.cast("double") == number), F.lit(False))
    return F.struct(F.when(fits, exact).alias("exact"), F.when(~fits, number).alias("rest"))


def exact_total(value: Column) -> Column:
    """Sum of numbers from :func:`to_exact_number`, as a double; null without any number."""
    exact, rest = F.sum(value["exact"]).cast("double"), F.sum(value["rest"])
    return F.when(exact.isNull(), rest).when(rest.isNull(), exact).otherwise(exact + rest)


def double_text(value: float | None) -> str | None:
    """Print a double in the saved-result format with the fewest digits that read back.

    Magnitudes from 0.001 up to but not including 10,000,000 print in plain
    decimal notation with at least one digit after the point; others print as
    one digit, a point, digits, ``E`` and the exponent, as in ``1.0E7``.
    """
    if value is None:
        return None
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign, digit_tuple, exponent = Decimal(repr(value)).as_tuple()
    digits = list(digit_tuple)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exponent += 1
    text = "".join(str(d) for d in digits)
    point = len(digits) + exponent
    prefix = "-" if sign else ""
    if 1e-3 <= abs(value) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{text}"
        if point >= len(text):
            return f"{prefix}{text}{'0' * (point - len(text))}.0"
        return f"{prefix}{text[:point]}.{text[point:]}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{point - 1}"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``, which may use it many times."""
    return F.get(F.transform(F.array(value), body), 0)


def _shortest_scientific(magnitude: Column) -> Column:
    """The shortest ``d.ddde±x`` text of a positive finite double that reads back to it exactly."""
    candidates = F.array(*[F.format_string(f"%.{k}e", magnitude) for k in range(17)])
    return F.get(F.filter(candidates, lambda text: text.cast("double") == magnitude), 0)


def _layout(digits: Column, exponent: Column, magnitude: Column) -> Column:
    """Significant digits and decimal exponent laid out as plain or ``E`` notation."""
    count = F.length(digits)
    point = exponent + F.lit(1)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= count, F.concat(digits, F.repeat(F.lit("0"), point - count), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substr(digits, point + F.lit(1))))
    )
    fraction = F.when(count > 1, F.substr(digits, F.lit(2))).otherwise(F.lit("0"))
    exponential = F.concat(F.substring(digits, 1, 1), F.lit("."), fraction, F.lit("E"), exponent.cast("string"))
    return F.when((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7)), plain).otherwise(exponential)


def _from_scientific(scientific: Column, magnitude: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(F.substring_index(scientific, "e", 1), r"\.", ""), "0+$", "")
    parts = F.struct(
        F.when(mantissa == F.lit(""), F.lit("0")).otherwise(mantissa).alias("digits"),
        F.substring_index(scientific, "e", -1).cast("int").alias("exponent"),
    )
    return _let(parts, lambda p: _layout(p["digits"], p["exponent"], magnitude))


def format_value(c: Column | str) -> Column:
    """Render a double as unrounded text that reads back exactly to the same double.

    Same format as :func:`double_text`, built from JVM expressions: the
    JVM's own double-to-text conversion does not always choose the fewest
    digits, so the value is printed at each precision from 1 to 17 significant
    digits and the first that reads back exactly is kept. Intermediate values
    are bound once per row. It is meant for result tables after aggregation,
    whose size is the number of groups.
    """
    value = _col(c).cast("double")
    magnitude = F.abs(value)
    body = _let(_shortest_scientific(magnitude), lambda scientific: _from_scientific(scientific, magnitude))
    negative = value.cast("string").startswith("-")
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(value == 0, F.concat(sign, F.lit("0.0")))
        .otherwise(F.concat(sign, body))
    )
