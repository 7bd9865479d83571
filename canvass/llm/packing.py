"""Packing documents into training sequences of several permitted lengths.

Every part of the input is packed on its own, as it is read: documents are
never shuffled, and sequences hold neighbours of the given order. Within a part,
every sequence takes the permitted length at which the pieces left fill it at
the least cost.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (1024, 2048, 4096, 8192)
PIECES_AT_ONCE = 4_096
WORD = r"[^\x20\x09-\x0D]+"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over all pairs."""
    return length * (1 + length / 32_768)


def pack(lengths: np.ndarray, permitted: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy packing of pieces no longer than the longest permitted sequence.

    Returns for every piece its bin and its offset there, and for every bin its
    permitted length. Each new bin starts with the longest piece left. For every
    permitted length it is filled on trial with the longest pieces that still
    fit, and the trial with the least cost per unit placed is kept, at
    the shortest permitted length that holds its contents.
    """
    sizes = sorted(int(s) for s in permitted)
    order = np.argsort(-lengths, kind="stable")
    values, firsts, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    left = {-int(v): [int(first), int(n)] for v, first, n in zip(values, firsts, counts)}
    known = sorted(left)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    chosen: list[int] = []

    def trial(size: int) -> tuple[float, int, list[tuple[int, int]]]:
        room, at, taken = size, len(known), []
        while (at := bisect_right(known, room, 0, at) - 1) >= 0:
            n = min(left[known[at]][1], room // known[at])
            taken.append((known[at], n))
            room -= n * known[at]
        held = sizes[bisect_left(sizes, size - room)]
        return sequence_cost(held) / (size - room), held, taken

    while known:
        _, size, taken = min(trial(s) for s in sizes if s >= known[-1])
        filled = 0
        for length, n in taken:
            first, there = left[length]
            own = order[first : first + n]
            bins[own], offsets[own] = len(chosen), filled + length * np.arange(n)
            filled += length * n
            left[length] = [first + n, there - n]
            if there == n:
                del known[bisect_left(known, length)]
        chosen.append(size)
    return bins, offsets, np.array(chosen, dtype=np.int64)


def word_count(text_col: str = "text") -> Column:
    """Number of words between white space; zero for a null text."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))


def cut_text(text: Column, words: int) -> Column:
    """The text in pieces of so many words; joined together they are the text again."""
    return F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+(?:{WORD}+[\x20\x09-\x0D]*+){{1,{words}}}+"), F.lit(0))


def pack_documents(docs: DataFrame, length: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                   permitted: Sequence[int] = LENGTHS, pieces_at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """Where every document goes, and its text: (id, start, length, text, sequence_id, offset, sequence_length).

    The texts of a sequence in the order of their offsets are its contents.
    Every ``pieces_at_once`` consecutive pieces are packed together, and sequences are numbered by
    the mean place of their words, so sorted documents give sequences in nearly the same order.
    Lengths and positions count the units of ``length``, words unless another
    column is given. A document longer than the longest permitted sequence is
    cut into pieces, each one row with its ``start`` in the document and its own part of the
    text. Texts can only be cut at words: with other units, the first piece of a long document
    has the whole text and the others have null. Documents
    of length zero, or with a null or negative one, take no room: they have one row with a
    null sequence. Repeated rows are packed as often as they occur.
    """
    permitted = tuple(sorted(permitted))
    longest = permitted[-1]

    def placed(batches: list[pa.RecordBatch], first: int) -> tuple[list[pa.RecordBatch], int]:
        rows = pa.Table.from_batches(batches)
        lengths = rows["length"].to_numpy()
        bins, offsets, sizes = pack(lengths, permitted)
        middle = np.bincount(bins, lengths * np.arange(len(bins))) / np.bincount(bins, lengths)
        by_place = np.argsort(middle, kind="stable")
        bins, sizes = np.argsort(by_place)[bins], sizes[by_place]
        for name, values in (("sequence_id", bins + first), ("offset", offsets), ("sequence_length", sizes[bins])):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows.to_batches(), first + len(sizes)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []
        room = pieces_at_once
        for batch in batches:
            while batch.num_rows:
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                room -= waiting[-1].num_rows
                if not room:
                    full, next_id = placed(waiting, next_id)
                    waiting, room = [], pieces_at_once
                    yield from full
        if waiting:
            yield from placed(waiting, next_id)[0]

    units = F.coalesce((word_count(text_col) if length is None else length).cast("long"), F.lit(0))
    sized = docs.select(F.col(id_col), F.col(text_col).alias("text"), units.alias("_units"))
    cut = cut_text(F.col("text"), longest) if length is None else F.transform(
        F.sequence(F.lit(0), F.floor((F.col("_units") - 1) / longest)), lambda i: F.when(i == 0, F.col("text")))
    parts = F.when(F.col("_units") <= longest, F.array("text")).otherwise(cut)
    start = F.col("_part").cast("long") * longest
    pieces = sized.where("_units > 0").select(id_col, "_units", F.posexplode(parts).alias("_part", "text")).select(
        id_col, start.alias("start"), F.least(F.col("_units") - start, F.lit(longest)).alias("length"), "text")
    id_type = sized.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, text string, sequence_id long, offset long, sequence_length long"
    nothing = F.lit(0).cast("long")
    empty = sized.where("_units <= 0").select(id_col, nothing.alias("start"), nothing.alias("length"), "text")
    return pieces.mapInArrow(packed, schema).unionByName(empty, allowMissingColumns=True)
