"""Near-duplicate groups and personal data, against plain Python. All texts and identifiers are made up for the tests."""

import math
import re
import time

import numpy as np
import xxhash

from canvass.llm.components import connected_components
from canvass.llm.pii import FORMATS, format_spans, learnt_values, personal_data, redact, spans_text
from canvass.llm.simhash import fingerprint_links, near_duplicates
from pyspark.sql import functions as F

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def luhn(digits):
    return sum((2 * d - 9 * (d > 4)) if i % 2 else d for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_fingerprints_and_groups_of_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(70_000))
    texts = [(5, None, "x"), (3, "", "x"), (4, " \t\n", "x"), (9, "One two", "x"), (2, "one TWO", None), (2, "one TWO", None),
             (7, "É one two three four", "y"), (8, long_text, "y"), (6, long_text + " end", "y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, fingerprint string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in rows) == sorted((i, f"{plain_fingerprint(t):016x}") for i, t, _ in texts)
    groups = {r.doc_id: r.component_id for r in rows}
    assert (groups[3], groups[4], groups[5]) == (3, 3, 3)
    assert (groups[2], groups[9], groups[7]) == (2, 2, 7)
    assert groups[8] == groups[6] == 6
    assert near_duplicates(docs.limit(0)).count() == 0


def test_groups_follow_texts_where_ids_repeat_or_are_missing(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(5, a), (5, b), (3, b), (None, a), (None, "alone here")], "doc_id long, text string")
    found = sorted((r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
    names = {f"{plain_fingerprint(t):016x}": i for t, i in [(a, 5), (b, 3), ("alone here", None)]}
    assert len(found) == 5 and all(names[fingerprint] == component for fingerprint, component in found)


def test_links_are_all_pairs_within_three_bits(spark):
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in (0, 5, 63) for b in (1, 31, 40) for c in (2, 32, 62)} | {base, base ^ 0xFF, 0})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    expected = {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in fingerprint_links(nodes).collect()} == expected


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (11, 10)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 130)}}


def test_formats_match_the_plain_patterns(spark):
    texts = ["a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255", "+1 (555) 010-9999, 4111 1111 1111 1111", None, "",
             "é😀 4111-1111-1111-1111 q@w.er", "a@b." + "c." * 20_000 + "d", "1" * 50_000 + " " + "w" * 50_000, "+12 3456789 +1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", spans_text(format_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert set(FORMATS) == set(BASE)


def test_context_finds_local_numbers_and_redaction_hides_them(spark):
    known = [(i, f"Please call me +1 555 010 {1000 + i} today", "x") for i in range(20)]
    docs = spark.createDataFrame(known + [(50, "so call me 555-0199, ok", "x"), (50, "other text 5550", None), (51, None, "x"), (52, "", "x")],
                                 "doc_id long, text string, spans string")
    found = {(r.doc_id, spans) for r in personal_data(docs).collect() if (spans := ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans))}
    assert (50, "phone:11:19") in found and len(found) == 21
    texts = sorted((r.doc_id, r.text) for r in redact(docs).where("doc_id >= 50 and text is not null").collect())
    assert texts == [(50, "other text 5550"), (50, "so call me <PHONE>, ok"), (52, "")]
    assert redact(docs).count() == 24 and personal_data(docs.limit(0)).count() == 0


def test_a_context_with_many_other_values_is_not_trusted(spark):
    seen = [("the number", str(i), "phone" if i < 6 else None) for i in range(12)]
    values = learnt_values(spark.createDataFrame(seen, "context string, value string, kind string"))
    assert values.count() == 6


def test_many_unseen_numbers_are_learnt_round_by_round(spark):
    seen = [("call me", f"+1 555 010 {1000 + i}", "phone") for i in range(60)] + [("call me", f"555-{1000 + i}", None) for i in range(40)]
    seen += [("ring us", f"555-{1000 + i}", None) for i in range(50)] + [("or dial", f"555-{1000 + i}", None) for i in range(34, 55)]
    seen += [("since then", f"+1 555 010 {1000 + i}", "phone") for i in range(60)] + [("since then", f"{1950 + i}", None) for i in range(40)]
    seen += [("order number", f"+1 555 010 {1000 + i}", "phone") for i in range(6)] + [("order number", f"77{1000 + i}", None) for i in range(200)]
    found = {r.value for r in learnt_values(spark.createDataFrame(seen, "context string, value string, kind string")).collect()}
    assert found == {f"+1 555 010 {1000 + i}" for i in range(60)} | {f"555-{1000 + i}" for i in range(55)}


def test_only_fitting_values_are_learnt(spark):
    texts = [f"call me +1 555 010 {1000 + i}" for i in range(60)] + ["call me 2024 times", "the year 2024 was warm", "call me 555-0199", "at 555-0199 or a2024b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [clean[i] for i in range(60, 64)] == ["call me 2024 times", "the year 2024 was warm", "call me <PHONE>", "at <PHONE> or a2024b"]


def fits(value, kind):
    """The made-up values below that look like a kind without having its format."""
    return bool(re.fullmatch({"email": "[a-z0-9]+@[a-z]+", "phone": "555-[0-9]{4}"}.get(kind, "-"), value))


def plain_learnt(seen):
    """Kinds of values by the contexts that announce them; ``seen`` maps (context, value) to the kind of its format, if any."""
    seen = dict(seen)
    while True:
        said = {}
        for context in {c for c, _ in seen}:
            own = {v: k for (c, v), k in seen.items() if c == context}
            known, fitting, kind = max((sum(k == kind for k in own.values()), sum(k == kind or (not k and fits(v, kind)) for v, k in own.items()), kind) for kind in BASE)
            if known >= 5 and fitting >= 0.9 * len(own) and known / len(own) * math.log2(known) >= 2:
                said |= {v: kind for v, k in own.items() if not k and fits(v, kind)}
        if not said:
            return {v: k for (_, v), k in seen.items() if k}
        seen = {(c, v): k or said.get(v) for (c, v), k in seen.items()}


def test_learnt_spans_match_a_plain_search(spark):
    draw, seen, rows = np.random.default_rng(8), {}, []
    values = {"phone": ["+1 555 010 {}", "555-{}"], "email": ["a{}@b.de", "a{}@host"], None: ["{}", "{}-10-12"]}
    contexts = [("call me", "phone", 0.3), ("ring us", "phone", 0.8), ("write to", "email", 0.4), ("lived since", None, 0.5), ("é meet", "phone", 0.99)]
    for _ in range(400):
        text, mentioned = "", []
        for _ in range(int(draw.integers(0, 8))):
            context, kind, share = contexts[draw.integers(0, len(contexts))]
            plain = draw.random() < share
            value = values[kind][plain].format(draw.integers(1000, 1100))
            text += f"then {context} "
            mentioned.append((len(text), len(text) + len(value), value))
            seen[context, value] = None if plain else kind
            text += f"{value}, "
        rows.append((text, mentioned))
    kinds = plain_learnt(seen)
    assert {k for v, k in kinds.items() if fits(v, k)} == {"phone", "email"}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    for found in personal_data(docs).collect():
        assert [(s.start, s.end, s.kind) for s in found.spans] == [(a, b, kinds[v]) for a, b, v in rows[found.doc_id][1] if v in kinds]


def test_many_numbers_in_one_text_take_linear_time(spark):
    text = " ".join(f"row {i} 10.0.{i % 256}.{i % 200} is +49 170 {1000000 + i}, or 5550-{i}" for i in range(33_000))
    docs = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert time.monotonic() - began < 60
    assert clean[1].startswith("row 0 <IP> is <PHONE>, or") and clean[1].count("<IP>") == 33_000 and clean[1].count("<PHONE>") >= 33_000
