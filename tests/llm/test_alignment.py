"""Token alignment of two tokenizers, against a plain version that compares sets of ends. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from canvass.llm.alignment import align_tokens, common_ends, link_counts, with_link_scores

TEXTS = ["The quick brown fox, isn't it?", "", None, "naïve café 你好 🙂 ᚠᛇᚻ", "a <|endoftext|> b <s> </s> <0x41>", "a▁b", "  two  spaces \t\r\n\n x", "\0",
         "x" + " " * 300_000 + "y", "Donaudampfschifffahrt" * 2_000, "1234567890" * 50, "same text", "same text", " ", "\n"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(text, byte_file, piece_file):
    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    letters = {chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if chr(i) not in letters)}
    encoded = a.encode(f" {text}", add_special_tokens=False) if text else None
    ids = [encoded.ids, b.encode(text)] if text else [[], []]
    parts = [[bytes(letters[c] for c in t) for t in encoded.tokens] if text else [],
             [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], [], []
    ends = [list(accumulate(map(len, p))) for p in parts]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(own, at) if before < e <= end] for own, at in zip(ids, ends)])
        before = end
    return ids[0], ids[1], groups


def test_groups_links_and_scores_match_the_plain_version(spark, files):
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS)] + [(None, "same text", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, links string").repartition(3)
    aligned = align_tokens(docs, *files).cache()
    plain = {i: plain_alignment(text, *files) for i, text, _, _ in rows if text is None or len(text) < 10_000}
    found = {r.doc_id: r for r in aligned.collect()}
    assert len(found) == len(rows)
    for i, (a, b, groups) in plain.items():
        said = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (found[i].n_a, found[i].n_b, found[i].groups) == (len(a), len(b), said), TEXTS[i or 0]
        assert [divmod(link, 2**32) for link in found[i].links] == [(a[-1], b[-1]) for a, b in groups]
    assert found[5].n_a == 0 and found[8].n_a > 0 and found[9].n_a > 0

    counts = Counter(divmod(link, 2**32) for r in found.values() for link in r.links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    scored = {r.doc_id: r for r in with_link_scores(aligned, link_counts(aligned)).collect()}
    for i, row in found.items():
        links = [divmod(link, 2**32) for link in row.links]
        expected = len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)
        assert (scored[i].n_links, scored[i].n_best, scored[i].count_sum) == expected
    empty = align_tokens(docs.limit(0), *files)
    assert with_link_scores(empty, link_counts(empty)).count() == 0


def test_common_ends_of_many_texts_at_once():
    draw = np.random.default_rng(3)
    a_ends, b_ends, first, last, start = [], [], [], [], 0
    for _ in range(200):
        size = int(draw.integers(1, 60))
        first.append(len(a_ends))
        for ends in (a_ends, b_ends):
            inner = np.flatnonzero(draw.random(size - 1) < draw.random()) + 1
            ends.extend([*(start + inner), start + size])
        last.append(len(a_ends) - 1)
        start += size
    found = common_ends(*map(np.array, (a_ends, b_ends, first, last)))
    assert np.array(a_ends)[found].tolist() == sorted(set(a_ends) & set(b_ends))
