"""Benchmark passages in a corpus, found by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words. A window occurs in a
text only if each of its shingles does, so one shingle is enough to find all
candidates, and the rarest one gives the fewest. How rare the shingles are is
counted in the corpus first. Where a text has a window's rarest shingle, the
window must fit between the text's ends, and its words are then compared one by one.

The corpus is never shuffled: windows are sent to all tasks, in blocks of a
bounded size. Only places that hold a whole window are grouped by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import checkpointed

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Everything in ASCII but digits and small letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Windows sent to all tasks at a time, by the bytes of their words and about as many again for each one's place in a table.
BLOCK_BYTES = 32 << 20
BYTES_PER_WINDOW = 200


def words_of(text: Column) -> Column:
    """The words of a text with A to Z as small letters; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), SEPARATORS), "")


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """Distinct (item, window) with the window's length and the width of its shingles; an item with fewer words than a window is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    windows = items.select("item", "words", F.explode(starts).alias("start"))
    return windows.select("item", F.slice("words", F.col("start") + 1, window_words).alias("window")).distinct().select(
        "*", F.size("window").alias("length"), F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("width"))


def with_shingles(rows: DataFrame, words: str) -> DataFrame:
    """One row per shingle of ``width`` words: the columns of ``rows`` with the shingle's place ``at`` and its hash added."""
    placed = rows.where(F.size(words) >= F.col("width")).select("*", F.explode(F.sequence(F.lit(0), F.size(words) - F.col("width"))).alias("at"))
    return placed.withColumn("shingle", F.xxhash64(F.slice(words, F.col("at") + 1, F.col("width"))))


def with_rarest_shingle(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Windows with their rarest shingle and its offset; those with a shingle that no text has are left out."""
    own = with_shingles(windows, "window")
    known = F.broadcast(own.select("shingle").distinct())
    counts = checkpointed(with_shingles(texts, "words").join(known, "shingle").groupBy("shingle").agg(F.count("*").alias("n")))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("at").alias("offset"), "shingle")
    rarest = own.join(counts, "shingle", "left").groupBy(*windows.columns).agg(F.min(rarity).alias("rarest"))
    return checkpointed(rarest.where("rarest.n > 0").select(*windows.columns, "rarest.offset", "rarest.shingle"))


def window_places(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place in the texts where all words of a window stand: (id, text_hash, start, length, item)."""
    rarest = F.broadcast(with_rarest_shingle(windows, texts).drop("width"))
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
    met = with_shingles(texts, "words").join(rarest, "shingle").where(inside & (F.slice("words", start + 1, F.col("length")) == F.col("window")))
    return met.select("id", "text_hash", start.alias("start"), "length", "item")


def covered(places: Column) -> Column:
    """How many words lie in at least one of the (start, length) places, which are in order."""
    def add(state: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["n"] + F.greatest(end - F.greatest(state["end"], place["start"]), F.lit(0))).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda state: state["n"])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document, its number of words, how many of them lie in a benchmark window, and the items these come from.

    Returns (id, n_words, n_hit, items), with the items' ids as texts in order. Null and blank texts have no words. An item without an id
    marks words but is not named. Repeated rows stay repeated, either table may be empty and other columns are ignored. A benchmark
    whose windows take more than ``block_bytes`` is searched in several passes over the documents.
    """
    windows = checkpointed(item_windows(benchmark, item_col, item_text_col, window_words))
    widths, size = windows.agg(F.collect_set("width"), F.sum(F.octet_length(F.array_join("window", " ")) + BYTES_PER_WINDOW)).first()
    own_id, own_text = F.col(id_col).alias("id"), F.col(text_col)
    known = docs.select(own_id, F.xxhash64(own_text).alias("text_hash"), words_of(own_text).alias("words"))
    texts = known.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))

    blocks = -(-(size or 0) // block_bytes)
    places = known.select("id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("item")).limit(0)
    for block in range(blocks):
        places = places.unionByName(window_places(texts, windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(blocks)) == block)))
    hits = places.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    counts = known.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return counts.join(hits, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
