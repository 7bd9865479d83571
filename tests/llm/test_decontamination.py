"""Benchmark passages in documents, against a search of every window at every place. All texts are made up for the tests."""

import re
import time

import numpy as np
import pytest

from canvass.llm.decontamination import find_benchmark_passages


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(docs, benchmark, size=10):
    windows = {}
    for item, text in benchmark:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i: i + size]), set()).add(item)
    found = []
    for doc, text in docs:
        words, hit, items = plain_words(text), set(), set()
        for length in set(map(len, windows)):
            for i in range(len(words) - length + 1):
                if (own := windows.get(tuple(words[i: i + length]))) is not None:
                    hit.update(range(i, i + length))
                    items |= own
        found.append((doc, len(words), len(hit), sorted(str(i) for i in items if i is not None)))
    return sorted(found, key=repr)


def searched(spark, docs, benchmark, **options):
    docs = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, start int, items string").repartition(3)
    benchmark = spark.createDataFrame([(*row, "x") for row in benchmark], "item_id long, text string, window string")
    return sorted((tuple(r) for r in find_benchmark_passages(docs, benchmark, **options).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [32 << 20, 20_000])
def test_all_windows_are_found(spark, block_bytes):
    draw = np.random.default_rng(4)
    speech = ["Ab", "b", "É", "é", "7", "c's", "the", "you", "那", "-"]

    def text(size):
        return " ".join(speech[i] for i in draw.integers(0, len(speech), size) ** 2 // 10)

    benchmark = [(i, text(int(draw.integers(1, 25)))) for i in range(60)] + [(7, None), (8, ""), (9, "?!"), (None, text(12)), (3, text(11)), (3, text(11))]
    docs = [(i, text(int(draw.integers(0, 40)))) for i in range(80)]
    docs += [(100 + i, f"{text(5)}, {t} {text(4)}!") for i, (_, t) in enumerate(benchmark) if t] + [(None, None), (None, text(30)), (1, ""), (2, docs[0][1]), docs[0], docs[0]]
    expected = plain_passages(docs, benchmark)
    assert sum(n > 0 for _, _, n, _ in expected) > 60
    assert searched(spark, docs, benchmark, block_bytes=block_bytes) == expected


def test_only_whole_windows_count(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, item), (2, item.replace(" six", "")), (3, "ONE-two\nthree four five six seven eight nine ten."), (4, item.replace("one two", "two one")), (5, f"{item} {item}")]
    found = {r[0]: r[2] for r in searched(spark, docs, [(1, item)])}
    assert found == {1: 12, 2: 0, 3: 10, 4: 10, 5: 24}
    assert searched(spark, docs[:1], []) == [(1, 12, 0, [])] and searched(spark, [], [(1, item)]) == []


def test_a_very_long_text_takes_linear_time(spark):
    item = " ".join(f"item{i}" for i in range(40))
    long_text = " ".join(f"w{i % 5_000}" for i in range(1_000_000))
    searched(spark, [(1, "x")], [(1, item)])
    began = time.monotonic()
    assert searched(spark, [(1, f"{long_text} {item} {long_text} {item}")], [(1, item), (2, "w1 w2 w3")]) == [(1, 2_000_080, 80 + 3 * 400, ["1", "2"])]
    assert time.monotonic() - began < 60
