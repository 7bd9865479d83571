"""Quality verdicts against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

from canvass.llm.quality import COMMON_WORDS, FARTHEST_CLASSES, FARTHEST_WORDS, judge_quality

SCHEMA = "doc_id long, text string, lang string"
PUNCTUATION = ".,;:!?'\"()-"


def classes_of(text: str) -> list[int]:
    """Lower case, upper case, digits, white space, punctuation, other signs, letters beyond ASCII."""
    found = [0] * 7
    for c in text:
        tests = ("a" <= c <= "z", "A" <= c <= "Z", "0" <= c <= "9", c in " \t\n\r\x0b\x0c", c in PUNCTUATION, ord(c) < 128)
        found[tests.index(True) if True in tests else 6] += 1
    return found


def distance(own: list[int], others: list[int]) -> float:
    if not sum(own) or not sum(others):
        return 0.0
    p, q = [a / sum(own) for a in own], [b / sum(others) for b in others]
    terms = [x * math.log2(2 * x / (x + y)) for a, b in zip(p, q) for x, y in ((a, b), (b, a)) if x > 0]
    return math.sqrt(max(sum(terms) / 2, 0.0))


def rest(all_counts: list[list[int]], i: int) -> list[int]:
    """Sums over all lists but the one at i."""
    return [sum(column) - column[i] for column in zip(*all_counts)]


def coarse(classes: list[int]) -> list[int]:
    return [classes[0] + classes[1] + classes[6], *classes[2:6]]


def expected_distances(rows: list[tuple], own: set) -> dict:
    """Both distances of every document; languages in ``own`` have enough documents for common words."""
    classes = [classes_of(text or "") for _, text, _ in rows]
    found = {}
    for lang in own:
        places = [i for i, row in enumerate(rows) if row[2] == lang]
        words = [(rows[i][1] or "").lower().split() for i in places]
        held = Counter(w for ws in words for w in set(ws))
        common = sorted(held, key=lambda w: (-held[w], w))[:COMMON_WORDS]
        counts = [[*(ws.count(w) for w in common), sum(w not in common for w in ws)] for ws in words]
        for at, i in enumerate(places):
            found[rows[i][0]] = distance(classes[i], rest([classes[j] for j in places], at)), distance(counts[at], rest(counts, at))
    every = [coarse(c) for c in classes]
    for i, row in enumerate(rows):
        if row[2] not in own:
            found[row[0]] = distance(every[i], rest(every, i)), 0.0
    return found


def test_distances_and_verdicts_match_plain_python(spark):
    draw = random.Random(5)
    letters = {"en": "abcdefgh", "ru": "абвгдежз", None: "éèçabcde", "fi": "klmnopqr"}
    rows = []
    for lang, n in (("en", 80), ("ru", 60), (None, 55), ("fi", 3)):
        small = ["".join(draw.choices(letters[lang], k=2)) for _ in range(12)]
        for _ in range(n):
            words = [draw.choice(small) if draw.random() < 0.4 else "".join(draw.choices(letters[lang], k=6)) for _ in range(draw.randint(60, 130))]
            rows.append((len(rows), " ".join(words).capitalize() + draw.choice([".", " 12", "\n"]), lang))
    noise = " ".join(f"#{i}%$&" for i in range(120))
    rows += [(1000, noise, "ru"), (1001, noise + "!", "sv"), (1002, None, "en"), (1003, "", "xx")]

    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = expected_distances(rows, {"en", "ru", None})
    assert len(found) == len(rows)
    for doc_id, (classes, words) in expected.items():
        r = found[doc_id]
        assert math.isclose(r.class_distance, classes, abs_tol=1e-9) and math.isclose(r.word_distance, words, abs_tol=1e-9), doc_id
        far = r.n_words >= 80 and (classes > FARTHEST_CLASSES or words > FARTHEST_WORDS)
        assert r.kept == (not r.base_failed and not far)
    assert not found[1000].kept and not found[1001].kept and not found[1000].base_failed
    assert all(found[i].kept for i in range(198))


def test_a_document_alone_is_kept_and_an_empty_table_gives_no_rows(spark):
    text = " ".join(f"word{i}" for i in range(100))
    assert [r.kept for r in judge_quality(spark.createDataFrame([(1, text, "en")], SCHEMA)).collect()] == [True]
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
