"""Which tokens of two tokenizers cover the same text.

A text is encoded by a byte-level tokenizer (A) and by a piece tokenizer (B).
Where a token of A and a token of B end at the same byte, the text can be cut
for both at once. The cuts are found by divide and conquer: a common end near
the middle of a stretch is looked up by bisection, then both halves are cut in
the same way, until stretches without a common end remain. These are the groups.
All texts of a block go through the same steps together.

The tokens that meet at a cut are linked. Of two linked tokens one always ends
with the bytes of the other, so there are at most as many different links as the
two vocabularies have bytes, however many texts there are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import fresh_path

# How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space than this overflow the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{1000}")
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 512
# A link is one number: the token of A, shifted by so many bits, and the token of B.
B_BITS = 32
NO_TOKENS = np.array([], dtype=np.int32)


class ByteTokenizer:
    """A byte-level BPE tokenizer from the contents of its JSON file; special tokens are ordinary text."""

    def __init__(self, file: bytes) -> None:
        model = json.loads(file)
        special = {token["content"] for token in model["added_tokens"] if token["special"]}
        ids = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items()}
        self.tokens = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._file = file

    @cached_property
    def _steady(self) -> tokenizers.Tokenizer:
        steady = tokenizers.Tokenizer.from_str(self._file.decode())
        steady.encode_special_tokens = True
        return steady

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; every byte has a token, so they always give the text back."""
        if LONG_SPACE.search(text):
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype=np.int32)
        return np.array(self._fast.encode_ordinary(text), dtype=np.int32)


class PieceTokenizer:
    """A sentencepiece tokenizer from the contents of its model file."""

    def __init__(self, file: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray | None:
        """Token ids of a text, which the model puts a space before; None if they do not give the text back."""
        ids = self._model.encode(text)
        return np.array(ids, dtype=np.int32) if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else None


byte_tokenizer = lru_cache(maxsize=2)(ByteTokenizer)
piece_tokenizer = lru_cache(maxsize=2)(PieceTokenizer)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a_ends`` of all ends that are in ``b_ends`` too, in order.

    Both hold rising byte positions. ``first`` and ``last`` bound one stretch of ``a_ends`` per text; its last end is a common one.
    """
    found, low, high = [last], first, last
    while low.size:
        cut = _nearest_cut(a_ends, b_ends, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _nearest_cut(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per stretch ``low`` to ``high`` (exclusive), the common end nearest to its middle, or -1."""
    cut, middle = np.full(low.size, -1), (low + high) // 2
    left, step = np.flatnonzero(low < high), 0
    while left.size:
        for place in (middle[left] + step, middle[left] - step):
            inside = (place >= low[left]) & (place < high[left]) & (cut[left] < 0)
            ends = a_ends[place[inside]]
            common = b_ends[np.searchsorted(b_ends, ends)] == ends
            cut[left[inside][common]] = place[inside][common]
        step += 1
        left = left[(cut[left] < 0) & ((middle[left] + step < high[left]) | (middle[left] - step >= low[left]))]
    return cut


class Aligner:
    """Encodes blocks of texts with both tokenizers and groups their tokens."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        self.sides = (byte_tokenizer(byte_file), piece_tokenizer(piece_file))
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        most = max(map(len, self.sizes))
        self.named = {mark: np.array([f"{i}{mark}" for i in range(most)], dtype=object) for mark in ",|;"}

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of both sides; none if the piece tokenizer does not give the text back."""
        pieces = self.sides[1].encode(text) if text else None
        return (NO_TOKENS, NO_TOKENS) if pieces is None else (self.sides[0].encode(f" {text}"), pieces)

    def align(self, texts: Iterable[str | None]) -> list[pa.Array]:
        """Number of tokens of A and B, groups as text, and links, one entry per text."""
        encoded = [self.tokens(text) for text in texts]
        counts = np.array([[len(ids) for ids in pair] for pair in encoded], dtype=np.int64).reshape(-1, 2)
        ids = [np.concatenate([NO_TOKENS, *[pair[side] for pair in encoded]]) for side in (0, 1)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        stop = np.cumsum(counts, axis=0)
        held = counts[:, 0] > 0
        a_cut = common_ends(*ends, (stop - counts)[held, 0], stop[held, 0] - 1)
        b_cut = np.searchsorted(ends[1], ends[0][a_cut])

        cuts = np.concatenate([[0], np.searchsorted(a_cut, stop[:, 0])])
        links = pa.array((ids[0][a_cut].astype(np.int64) << B_BITS) | ids[1][b_cut])
        groups = self._groups_text(ids, a_cut, b_cut, stop.sum(axis=1))
        return [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), links)]

    def _groups_text(self, ids: list[np.ndarray], a_cut: np.ndarray, b_cut: np.ndarray, stops: np.ndarray) -> list[str]:
        """Per text, its groups as ``a1,a2|b1;a3|b2``: every token with the mark that follows it, put in order and joined."""
        a_sizes, b_sizes = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
        a_places = np.arange(ids[0].size) + np.repeat(b_cut + 1 - b_sizes, a_sizes)
        b_places = np.arange(ids[1].size) + np.repeat(a_cut + 1, b_sizes)
        parts = np.empty(ids[0].size + ids[1].size, dtype=object)
        parts[a_places], parts[b_places] = self.named[","][ids[0]], self.named[","][ids[1]]
        parts[a_places[a_cut]], parts[b_places[b_cut]] = self.named["|"][ids[0][a_cut]], self.named[";"][ids[1][b_cut]]
        return ["".join(parts[a:b].tolist())[:-1] for a, b in zip([0, *stops], stops)]


def text_blocks(batch: pa.RecordBatch, column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``most_bytes`` of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
    starts = np.flatnonzero(np.diff(ends // most_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of every text: (id, n_a, n_b, groups, links).

    ``byte_file`` and ``piece_file`` are the tokenizers' files, read once where the job is started. ``groups`` holds the token ids as
    ``a1,a2|b1;a3|b2``, ``links`` the tokens that end together, a << 32 | b, one per group. Texts that are null or
    empty, or that a tokenizer does not give back byte for byte, have no tokens. Whole texts are encoded, in blocks of a bounded
    size. Repeated rows stay repeated, an empty table gives an empty result and other columns are ignored.
    """
    files = Path(byte_file).read_bytes(), Path(piece_file).read_bytes()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([block["id"], *aligner.align(block["text"].to_pylist())], ["id", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(aligned, f"id {kind}, n_a long, n_b long, groups string, links array<long>")
    return found.withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """The dictionary between the two vocabularies: how often each pair of tokens is linked, as (a, b, n)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return counts.select(F.shiftright("link", B_BITS).cast("int").alias("a"), F.col("link").bitwiseAND(F.lit((1 << B_BITS) - 1)).cast("int").alias("b"), "n")


def with_link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by how usual they are: n_links, n_best and count_sum.

    ``n_best`` counts the links whose pair is the most frequent of its token of B, ties included; ``count_sum`` adds up the
    pairs' counts. The table of pairs is bounded by the vocabularies, so every task gets all of it.
    """
    table = counts.toPandas()
    pairs = (table["a"].to_numpy(np.int64) << B_BITS) | table["b"].to_numpy(np.int64)
    order = np.argsort(pairs)
    pairs, n = pairs[order], table["n"].to_numpy(np.int64)[order]
    best = (table["n"] == table.groupby("b")["n"].transform("max")).to_numpy(np.int64)[order]

    @F.arrow_udf("struct<n_links:long,n_best:long,count_sum:long>")
    def scores(links: pa.Array) -> pa.Array:
        blocks = [block_scores(links.slice(start, BLOCK_ROWS)) for start in range(0, len(links), BLOCK_ROWS)]
        return pa.concat_arrays(blocks) if blocks else block_scores(links)

    def block_scores(links: pa.Array) -> pa.Array:
        at = np.searchsorted(pairs, links.flatten().to_numpy())
        sizes = pc.fill_null(pc.list_value_length(links), 0).to_numpy()
        ends = np.cumsum(sizes)
        sums = [np.concatenate([[0], np.cumsum(values[at])]) for values in (best, n)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *[pa.array(s[ends] - s[ends - sizes]) for s in sums]], ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("links", scores("links")).select(*[c for c in aligned.columns if c != "links"], "links.*")


def saved_alignment(aligned: DataFrame) -> DataFrame:
    """Write aligned rows to a new folder under the shared one, so that texts are encoded once; returns the written table."""
    path = fresh_path(aligned.sparkSession, "alignment")
    aligned.write.parquet(path)
    return aligned.sparkSession.read.parquet(path)
