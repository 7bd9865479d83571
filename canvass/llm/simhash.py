"""SimHash near-duplicates: fingerprints, bit-distance links and their groups.

A fingerprint is cut into 32 segments of two bits. Sorting the bits inside a
segment writes its bit count in unary (00, 01, 11), so the whole vector of
counts fits one 64-bit code, and the Manhattan distance between two vectors is
the number of differing code bits. That distance never exceeds the bit
distance of the fingerprints, which makes it a safe first test.

Candidates come from a grid over the counts. With the segments dealt to
``max_bits + 3`` blocks, two fingerprints within ``max_bits`` agree on the
counts of at least three blocks; every choice of three blocks is one grid
whose cells are joined by equality. Equal fingerprints are one node from the
start, so a large group of copies adds one row per cell, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.components import connected_components
from canvass.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15
SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; zero for a text without words.

    Words are separated by ASCII white space, A to Z count as lower case, and
    repeated shingles count as often as they occur. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        octets = np.array(block, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """text_fingerprint of a text column, in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary, as one 64-bit code."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    low = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(EVEN_BITS))
    high = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS))
    return low.bitwiseOR(F.shiftleft(high, 1))


def grid_masks(max_bits: int) -> list[int]:
    """One signed 64-bit mask per grid: the code bits of three of the max_bits + 3 blocks."""
    blocks = [0] * (max_bits + 3)
    for segment in range(SEGMENTS):
        blocks[segment * len(blocks) // SEGMENTS] |= 3 << (2 * segment)
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different fingerprints within ``max_bits``, as (left, right) node ids.

    ``nodes`` has one row per distinct fingerprint: (node, fingerprint). A pair
    that shares several cells is returned once.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                                for i, m in enumerate(grid_masks(max_bits))]))
    placed = nodes.withColumn("counts", segment_counts(F.col("fingerprint"))).select("*", cells.alias("at"))
    placed = placed.select("node", "fingerprint", "counts", "at.grid", "at.cell")
    a, b = placed.alias("a"), placed.alias("b")
    near = (
        (F.col("a.grid") == F.col("b.grid"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
    )
    return a.join(b, near).select(F.col("a.node").alias("left"), F.col("b.node").alias("right")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Iterable[str | Column] = (),
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and group of every row: (id, fingerprint, component_id, carried columns).

    Two texts are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links, the row's own id if there is none smaller. Null and blank texts
    have fingerprint zero and are linked like any other. Groups follow the
    texts, so different texts under one id are not linked by it; a group whose
    ids are all null has a null ``component_id``. Repeated rows stay repeated, an empty table gives an empty result, and other columns of
    ``docs`` are ignored unless named in ``carry``.
    """
    marked = checkpointed(docs.select(
        F.col(id_col).alias("_id"), fingerprint_column(text_col, shingle_words).alias("_fingerprint"), *carry
    ))
    nodes = checkpointed(marked.groupBy(F.col("_fingerprint").alias("node")).agg(F.min("_id").alias("first")))
    links = fingerprint_links(nodes.select("node", F.col("node").alias("fingerprint")), max_bits)
    found = nodes.join(connected_components(links, "left", "right"), "node", "left")
    found = checkpointed(found.select("node", "first", F.coalesce("component", "node").alias("component")))
    smallest = found.groupBy("component").agg(F.min("first").alias("_component"))
    groups = found.join(smallest, "component").select(F.col("node").alias("_fingerprint"), "_component")
    carried = [c for c in marked.columns if c not in ("_id", "_fingerprint")]
    return marked.join(groups, "_fingerprint").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("_component").alias("component_id"),
        *carried,
    )
