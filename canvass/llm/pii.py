"""Personal data in text: fixed formats, and identifiers learnt from their context.

Emails, IP addresses, payment cards and phone numbers with a fixed format are
the seeds. The two words before a seed form a lexical pattern. Patterns and
the values they introduce make a graph: a pattern is trusted when it has enough
known identifiers of one kind and nearly all its other values look like that kind, and a value is known when a
trusted pattern introduces it. In the end, values such as local phone
numbers without a country code are found by the words that announce them.

Everything runs as column expressions, grouping and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
# A run of characters is entered only at its start or right after the match
# before, and is never given back, so that long runs take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
# A word with a digit or an at sign, and groups of digits that follow it, also before a comma or the like.
MENTION = r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+(?: \(?[0-9][0-9().-]*+(?=[^\s\p{L}\p{N}]*+(?!\S)))*+"
LEAST_DIGITS = 4
# The last two words of a reversed text.
LAST_WORDS = r"^[^\p{L}]*+(\p{L}++[^\p{L}]++\p{L}++)"
CHUNK = 256
LEAST_VALUES = 5
LEAST_SHARE = 0.9
LEAST_WEIGHT = 2.0
DATE = r"^(?:(?:19|20)[0-9]{2}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2(?:19|20)?[0-9]{2})$"



def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Hand a value to ``body``, which may use it many times, after computing it once."""
    return F.get(F.transform(F.array(value), body), 0)


def chunks_of(items: Column) -> Column:
    """A list in chunks of bounded size; the last one may be empty."""
    return _let(items, lambda own: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(own) / CHUNK).cast("int")), lambda i: F.slice(own, i * CHUNK + 1, CHUNK)))


def running(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The result of ``step`` over all numbers so far, beginning with zero, after each number.

    Results are gathered chunk by chunk, so that a long list is not copied for every number.
    """
    def chunk(last: Column, own: Column) -> Column:
        start = F.struct(last.alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(own, start, lambda s, x: F.struct(step(s["last"], x).alias("last"), F.concat(s["all"], F.array(step(s["last"], x))).alias("all")))

    def add(state: Column, own: Column) -> Column:
        return _let(chunk(state["last"], own), lambda c: F.struct(c["last"].alias("last"), F.concat(state["all"], F.array(c["all"])).alias("all")))

    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.aggregate(chunks_of(numbers), start, add, lambda state: F.flatten(state["all"]))


def located_matches(text: Column, pattern: str, with_context: bool = False) -> Column:
    """Every match with its start, end and value, and on request the two words before it.

    Positions count code points from zero, the end is exclusive. The texts
    between the matches are measured along with the matches themselves.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def place(piece: Column, end: Column) -> Column:
        fields = [(end - F.length(piece["value"])).alias("start"), end.alias("end"), piece["value"].alias("value")]
        return F.struct(*fields, *[context_of(piece["gap"]).alias("context")] * with_context)

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return F.zip_with(found, running(lengths, lambda a, b: a + b), place)

    matches = _let(F.filter(pieces, lambda p: p["value"].isNotNull()), placed)
    return F.when(text.rlike(pattern), matches).otherwise(F.array())


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    def term(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (i % 2 + 1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), term), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check a match of a format must pass to count."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def kind_spans(text: Column, kind: str) -> Column:
    """Valid matches of one fixed format: array of (start, rank, end, kind)."""
    valid = F.filter(located_matches(text, FORMATS[kind]), lambda m: is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def in_order(spans: list[Column]) -> Column:
    """Spans of all kinds, sorted by start and then by the order of the kinds."""
    return F.sort_array(F.concat(*spans))


def format_spans(text: Column) -> Column:
    """Spans of all fixed formats in order."""
    return in_order([kind_spans(text, kind) for kind in KINDS])


def touches(spans: Column, start: Column, end: Column) -> Column:
    """Whether one of the spans, which are in order and apart from each other, shares a character with a stretch.

    The spans that begin before its end are counted by halving, and the last of them decides.
    """
    steps = F.transform(F.sequence(F.ceil(F.log2(F.size(spans) + 1)).cast("int"), F.lit(0)), lambda i: F.power(2, i).cast("int"))
    begun = F.aggregate(steps, F.lit(0), lambda n, i: n + F.when(F.get(spans, n + i - 1)["start"] < end, i).otherwise(0))
    return F.coalesce(_let(begun, lambda n: F.get(spans, n - 1)["end"] > start), F.lit(False))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def context_of(before: Column) -> Column:
    """The last two words before a mention in lower case; null if there are fewer."""
    words = F.reverse(F.regexp_extract(F.reverse(before), LAST_WORDS, 1))
    return F.lower(F.nullif(F.regexp_replace(words, r"[^\p{L}]+", " "), F.lit("")))


def mentions(text: Column) -> Column:
    """Words and groups of digits with an at sign or several digits: array of (start, end, value, context)."""
    def trimmed(m: Column) -> Column:
        value = F.regexp_replace(m["value"], r"[^\p{L}\p{N}]++$", "")
        return F.struct(m["start"].alias("start"), (m["start"] + F.length(value)).alias("end"), value.alias("value"),
                        m["context"].alias("context"))

    def telling(m: Column) -> Column:
        return m["value"].contains("@") | (F.regexp_count(m["value"], F.lit("[0-9]")) >= LEAST_DIGITS)

    return F.transform(F.filter(located_matches(text, MENTION, with_context=True), telling), trimmed)


def fits_kind(value: Column, kind: str) -> Column:
    """Whether a value of no fixed format looks like the kind: a local phone number, a mistyped card and the like."""
    digits = F.regexp_count(value, F.lit("[0-9]"))
    plain = value.rlike(r"^[+(]*[0-9][0-9 ()./-]*$")
    if kind == "email":
        return value.rlike("^[^@]+@[^@]+$")
    if kind == "ip":
        return value.rlike(r"^(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}$")
    if kind == "card":
        return plain & digits.between(12, 19)
    return plain & digits.between(5, 15) & ~value.rlike(DATE)


def learnt_values(seen: DataFrame, least_values: int = LEAST_VALUES, least_share: float = LEAST_SHARE,
                  least_weight: float = LEAST_WEIGHT) -> DataFrame:
    """Values that trusted contexts introduce, as (value, kind).

    ``seen`` has one row per mention: (context, value, kind), with the kind
    of seeds and null for the rest. Each round trusts the contexts that have at
    least ``least_values`` different known values of one kind, and marks their other values that look like
    that kind with it. Values of another kind, and unknown ones that do not look like this kind, speak against a
    context and may make up what ``least_share`` leaves. Unknown ones that do look like it only dilute the known ones:
    the share of known values times the logarithm of their number must reach ``least_weight``, so
    the more is known, the more can be learnt. Rounds go on until one finds nothing new.
    Rows are reduced to distinct pairs before anything else.
    """
    graph = checkpointed(seen.where("context is not null").groupBy("context", "value").agg(F.max("kind").alias("kind")))
    known = F.greatest(*[F.struct(
        F.count_if(F.col("kind") == k).alias("n"),
        F.count_if((F.col("kind") == k) | (F.col("kind").isNull() & fits_kind(F.col("value"), k))).alias("fitting"),
        F.lit(k).alias("kind")) for k in KINDS])
    while True:
        trusted = (
            graph.groupBy("context").agg(F.count("*").alias("n"), known.alias("best"))
            .where((F.col("best.n") >= least_values) & (F.col("best.fitting") >= least_share * F.col("n"))
                   & (F.col("best.n") / F.col("n") * F.log2("best.n") >= least_weight))
            .select("context", F.col("best.kind").alias("said"))
        )
        fits = reduce(lambda other, k: F.when(F.col("said") == k, fits_kind(F.col("value"), k)).otherwise(other), KINDS, F.lit(False))
        said = checkpointed(graph.where("kind is null").join(trusted, "context").where(fits).groupBy("value").agg(F.max("said").alias("said")))
        if said.isEmpty():
            return graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"))
        graph = checkpointed(graph.join(said, "value", "left").select("context", "value", F.coalesce("kind", "said").alias("kind")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning: float) -> DataFrame:
    """Personal data of every row: (id, text_hash, base, spans).

    ``base`` holds the spans of fixed formats, ``spans`` those and the learnt
    ones that do not touch them. Null texts count as empty, whole texts are
    read, repeated rows stay repeated and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = checkpointed(docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text).alias("text_hash"), *[kind_spans(text, kind).alias(kind) for kind in KINDS],
        mentions(text).alias("mentions")))
    marked = F.transform("mentions", lambda m: m.withField("kind", F.coalesce(
        *[F.when(touches(F.col(kind), m["start"], m["end"]), F.lit(kind)) for kind in KINDS])))
    each = found.select("_id", "text_hash", F.explode(marked).alias("m")).select("_id", "text_hash", "m.*")
    rank = reduce(lambda other, i: F.when(F.col("kind") == KINDS[i], i).otherwise(other), range(len(KINDS)), F.lit(None))
    learnt = each.where("kind is null").drop("kind").join(learnt_values(each.select("context", "value", "kind"), **learning), "value")
    learnt = learnt.groupBy(F.col("_id").alias("_of"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).alias("more"))
    same = F.col("_id").eqNullSafe(F.col("_of")) & (F.col("text_hash") == F.col("_hash"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more")))
    joined = found.join(learnt, same, "left").select("_id", "text_hash", in_order([F.col(kind) for kind in KINDS]).alias("base"), "more")
    return joined.select(F.col("_id").alias(id_col), "text_hash", "base", spans.alias("spans"))


def redacted_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; touching spans become one.

    Finding a place in a text takes longer the later it is, so the text is first cut into stretches of a bounded number of spans.
    """
    def cuts(ends: Column) -> Column:
        def cut(s: Column, i: Column) -> Column:
            return F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("after"), s["start"].alias("start"), s["kind"].alias("kind"))

        return F.filter(F.transform(spans, cut), lambda c: c["start"] >= c["after"])

    def stretch(own: Column) -> Column:
        first = F.get(own, 0)["after"]
        part = F.struct(first.alias("first"), text.substr(first + 1, F.element_at(own, -1)["start"] - first).alias("text"))
        return _let(part, lambda p: F.array_join(F.transform(own, lambda c: F.concat(
            p["text"].substr(c["after"] - p["first"] + 1, c["start"] - c["after"]), F.lit("<"), F.upper(c["kind"]), F.lit(">"))), ""))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    hidden = F.array_join(F.transform(F.filter(chunks_of(_let(ends, cuts)), lambda own: F.size(own) > 0), stretch), "")
    tail = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(hidden, tail)).otherwise(text)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning: float) -> DataFrame:
    """Replace personal data in every text, keeping all rows and columns.

    Texts without a digit or an at sign hold none and are passed on without a
    shuffle. Taking out one identifier can set free another that it was run
    together with, so the fixed formats are applied once more afterwards. Null
    texts stay null.
    """
    rows = docs.select(F.struct("*").alias("row"))
    own_id, own_text = F.col("row")[id_col], F.col("row")[text_col]
    may_hold = F.coalesce(own_text.rlike("[@0-9]"), F.lit(False))
    suspects = rows.where(may_hold)
    found = personal_data(suspects.select(own_id.alias("id"), own_text.alias("text")), "id", "text", **learning)
    found = found.where(F.size("spans") > 0).groupBy("id", "text_hash").agg(F.first("spans").alias("spans"))
    same = own_id.eqNullSafe(F.col("id")) & (F.xxhash64(own_text) == F.col("text_hash"))
    clean = F.when(F.col("spans").isNull(), own_text).otherwise(redacted_text(own_text, F.col("spans")))
    once = suspects.join(found, same, "left").select("row", clean.alias("text")).withColumn("again", format_spans(F.col("text")))
    twice = once.select(F.col("row").withField(text_col, redacted_text(F.col("text"), F.col("again"))).alias("row"))
    return twice.unionByName(rows.where(~may_hold)).select("row.*")
