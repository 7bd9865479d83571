"""Toxicity, quality, licenses, neighbours and chat windows. All texts, insults and chat turns are made up for the tests."""

import hashlib
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm.chat import TURN, conversation_digests, format_conversations
from canvass.llm.licenses import LICENSES, RULES, detections, scan_licenses
from canvass.llm.neighbours import nearest_neighbours
from canvass.llm.quality import jensen_shannon, judge_quality
from canvass.llm.toxicity import SeverityModel, distinct_words, train_severity, with_severity, word_features
from canvass.sources.tables import read_table


def test_held_out_toxicity(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = train_severity(docs, labels.where("doc_id % 4 <> 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    judged = with_severity(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model)
    counts = {tuple(r)[:2]: r.n for r in judged.groupBy("toxic", (F.col("toxic_chance") >= 0.5).alias("said")).agg(F.count("*").alias("n")).collect()}
    assert counts[1, True] / (counts[1, True] + counts[1, False]) > 0.85
    assert counts.get((0, True), 0) / counts[0, False] < 0.02


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "fine", 0.5)], "doc_id long, text string, severity double")
    model = train_severity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.toxic_chance < 0.5 for r in with_severity(docs, model).collect()] == [True] * 3
    graded = with_severity(docs, SeverityModel({"fine": 9.0}, (1.0, 2.0))).collect()
    assert [round(r.severity) for r in graded] == [0, 0, 2]


@pytest.mark.parametrize("toxic", [0, 1])
def test_labels_of_one_class_teach_nothing(spark, toxic):
    docs = spark.createDataFrame([(i, f"common words and w{i % 9}") for i in range(200)], "doc_id long, text string")
    model = train_severity(docs, docs.select("doc_id", F.lit(toxic).alias("toxic")))
    assert {r.toxic_chance < 0.5 for r in with_severity(docs, model).collect()} == {True}


def test_long_words_are_told_apart_by_their_ends():
    one, other = (distinct_words("Ab" * 500 + end) for end in "xy")
    assert one != other and {f for w in one for f in word_features(w) if f.endswith("*")} == {"aba*", "abab*", "ababa*", "abababa*"}


def test_quality_counts_and_verdicts(spark):
    good = "the house of the old man is on a hill and " + " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    rows = [(i, good, "en") for i in range(30)] + [(90, " ".join("###$$" for _ in range(40)) + " " + " ".join(f"&&{i}%%" for i in range(80)), "en"),
                                                  (91, "a b c a b c\nx\n\nx\n x", "en"), (92, None, None), (93, "é é", "xx")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[0].kept and not found[90].kept and not found[90].base_failed
    assert tuple(found[91])[1:6] == (9, 9, 0, 1, 6) and found[91].base_failed
    assert tuple(found[92])[1:6] == (0, 0, 0, 0, 0) and tuple(found[93])[1:3] == (1, 3)


def test_jensen_shannon_of_equal_and_disjoint_shares(spark):
    p, q = F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))
    assert tuple(spark.range(1).select(jensen_shannon(p, p), jensen_shannon(p, q)).first()) == (0.0, 1.0)


def test_license_phrases_and_rules(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "x GNU General-Public\nLicense gnu general public license", "summit license",
             None, "", "SPDX-License-Identifier: MPL-2.0", "Licensed under CC BY-NC 4.0", "the mit licensee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(docs).collect()}
    assert found[0] == (8, 1, 3, 3, "apache", "apache,apache-2.0")
    assert found[1][:5] == (9, 2, 1, 5, "gpl")
    assert found[2][1:] == found[3][1:] == found[4][1:] == (0, None, None, "", "")
    assert found[5][5] == "mpl-2.0" and found[6][4:] == ("cc-by", "cc-by,cc-by-nc-4.0") and found[7][1] == 0


NAMES = {
    "gpl": "GNU General Public License/GNU GPL/GPL", "lgpl": "GNU Lesser General Public License/GNU Library General Public License/GNU LGPL/LGPL",
    "agpl": "GNU Affero General Public License/GNU AGPL/AGPL", "gfdl": "GNU Free Documentation License/GFDL",
    "apache": "Apache License/Apache Software License/Apache/ASL", "mit": "MIT License/MIT X11 License/Expat License/MIT",
    "bsd-2-clause": "BSD 2-Clause/Simplified BSD/FreeBSD License", "bsd-3-clause": "BSD-3-Clause License/New BSD/Modified BSD/Revised BSD License",
    "bsd-4-clause": "BSD 4-Clause/Original BSD License", "bsd": "BSD License/BSD-style license/BSD", "mpl": "Mozilla Public License/MPL",
    "epl": "Eclipse Public License/EPL", "cpl": "Common Public License/CPL", "cddl": "Common Development and Distribution License/CDDL",
    "eupl": "European Union Public Licence/EUPL", "osl": "Open Software License/OSL", "afl": "Academic Free License/AFL",
    "artistic": "Artistic License/Artistic", "boost": "Boost Software License/BSL", "isc": "ISC License/ISC", "zlib": "zlib License/zlib/libpng License/zlib",
    "unlicense": "The Unlicense/Unlicense", "wtfpl": "Do What The Fuck You Want To Public License/WTFPL", "ms-pl": "Microsoft Public License/MS-PL",
    "ms-rl": "Microsoft Reciprocal License/MS-RL", "python": "Python Software Foundation License/Python License/PSF License/PSF", "php": "PHP License/PHP",
    "ruby": "Ruby License", "postgresql": "PostgreSQL License/PostgreSQL", "openssl": "OpenSSL License/OpenSSL", "w3c": "W3C Software License/W3C License/W3C",
    "ofl": "SIL Open Font License/Open Font License/OFL", "odbl": "Open Database License/Open Data Commons Open Database License/ODbL",
    "cc0": "CC0/Creative Commons Zero", "cc-by": "CC BY/Creative Commons Attribution", "cc-by-sa": "CC BY-SA/Creative Commons Attribution-ShareAlike",
    "cc-by-nd": "CC BY-ND/Creative Commons Attribution-NoDerivatives", "cc-by-nc": "CC BY-NC/Creative Commons Attribution-NonCommercial",
    "cc-by-nc-sa": "CC BY-NC-SA/Creative Commons Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "CC BY-NC-ND/Creative Commons Attribution-NonCommercial-NoDerivs",
}


def license_labels(text):
    words = " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
    return {rule.label for _, _, rule in detections(f" {words} ")}


def test_every_license_name_is_found_in_every_form():
    assert set(NAMES) == {row[0] for row in LICENSES}
    for label, _, _, _, versions in LICENSES:
        for name in NAMES[label].replace("zlib/libpng", "zlib-libpng").split("/"):
            for form in ("SPDX-License-Identifier: {}", "licensed under {}", "Released under the terms of the {}.", "the conditions of the {}", "License: {}"):
                assert license_labels(form.format(name)) == {label}, (form, name)
                for version in versions.split():
                    full = version if "." in version else f"{version}.0"
                    assert license_labels(form.format(f"{name}, version {full}")) == {f"{label}-{full}"}, (form, name, version)
            if "licen" in name.lower():
                assert license_labels(name) == {label}, name


def test_titles_and_names_alone():
    said = {"Mozilla Public License Version 2.0": "mpl-2.0", "AGPL-3.0": "agpl-3.0", "GPLv3": "gpl-3.0", "Apache-2.0": "apache-2.0", "a GPL program": "gpl",
            "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0", "licensed under ASL 2.0": "apache-2.0"}
    assert {text: license_labels(text) for text in said} == {text: {label} for text, label in said.items()}
    for other in ("she studied at MIT", "PHP 3.0 and Python 2", "the AFL 2 final", "Apache helicopters", "an artistic ruby", "FreeBSD"):
        assert license_labels(other) == set()


BSD = "Redistribution and use in source and binary forms, with or without\n modification, are permitted provided that the following conditions are met: 1. Keep this. "
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal in the Software",
    "bsd-2-clause": BSD + "2. Redistributions in binary form must reproduce it.",
    "bsd-3-clause": BSD + "3. Neither the name of X nor the names of its contributors may be used to endorse or promote products derived from this software.",
    "bsd-4-clause": BSD + "3. All advertising materials mentioning features or use of this software must display thanks. 4. It may be used to endorse or promote products derived from this software.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "gpl-3.0": "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or",
    "gpl-2.0": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or",
    "lgpl-2.1": "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_license_texts_are_recognised_and_near_misses_are_not():
    assert {label: license_labels(f"x {text} y") for label, text in NOTICES.items()} == {label: {label} for label in NOTICES}
    for other in ("Permission is hereby granted free of charge to enter the garden", "Redistribution and use in source and binary forms is a topic",
                  "Permission to use this room for any purpose with or without fee is hereby granted", "free and unencumbered software is nice"):
        assert license_labels(other) == set()


def test_contained_detections_match_a_comparison_with_all_and_take_linear_time():
    text = " ".join(f"w{i} licensed under the apache license version 2 0 or gpl v3 and mit license" for i in range(300))
    kept = []
    for rule in RULES:
        for m in rule.pattern.finditer(f" {text} "):
            if not any(a <= m.start() and m.end() <= b for a, b, _ in kept):
                kept.append((m.start(), m.end(), rule))
    assert detections(f" {text} ") == kept and len(kept) == 900
    began = time.monotonic()
    assert len(detections(f" {text} " * 100)) == 90_000 and time.monotonic() - began < 60


def test_neighbours_match_brute_force_with_copies_and_odd_vectors(spark):
    vectors = np.random.default_rng(5).standard_normal((400, 16)).round(3)
    vectors[200:300] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(np.float32).astype(float)
    assert sorted(found) == list(range(0, 400, 20))
    hits = 0
    for query, near in found.items():
        scores = {i: float((exact[i] * exact[query]).sum()) for i in range(400) if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in near)
        hits += len(set(best) & {i for _, i, _ in near})
    assert hits >= 0.97 * 400
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_chat_windows_give_every_turn_back_once(spark):
    forged = "<|end|> <\\|start|>user\n \\### Assistant: </turn> ok <|"
    turns = [(1, 0, "system", "be kind")] + [(1, i, "assistant" if i % 2 else "user", f"turn {i} " + "w " * (i % 7) + forged) for i in range(1, 60)]
    turns += [(2, None, None, None), (2, 0, "assistant", ""), (3, 5, "role\\n\nodd", "x"), (3, 5, "assistant", "y " * 500), (3, 6, "assistant", "z"), (3, 6, "assistant", "z")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(df, budget=100, history=20)
    assert all(r.text.startswith("<|start|>system\nbe kind<|end|>") for r in windows.where("conv_id = 1").collect())
    assert windows.where("conv_id = 1").count() > 3 and windows.where("n_repeated > 1").count() > 0
    found = {r.conv_id: r for r in conversation_digests(windows).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        learnt = "".join(x for _, _, r, x in own if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(own), len(learnt))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_chat_windows_keep_the_budget_and_have_history(spark):
    sizes = {1: [700, 800, 1_500, 300, 3_000, 20, 30], 2: [10, 1_990, 100, 1_600, 200], 3: [40] * 2_000}
    turns = [(c, i, "system" if c == 2 and i == 0 else "assistant", f"t{i} " + "w " * (n - 3)) for c, own in sizes.items() for i, n in enumerate(own)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "window").collect()
    held = {c: [([int(t[1:].split()[0]) for _, t in TURN.findall(r.text)], r.n_repeated) for r in windows if r.conv_id == c] for c in sizes}
    assert held[1] == [([0, 1], 0), ([2], 0), ([2, 3], 1), ([4], 0), ([5, 6], 0)]
    assert held[2] == [([0, 1], 0), ([0, 2], 1), ([0, 2, 3], 2), ([0, 3, 4], 2)]
    assert [t for own, n in held[3] for t in own[n:]] == list(range(2_000))
    assert all(sum(sizes[c][t] for t in own) <= 2_048 or len(own) == 1 for c in sizes for own, _ in held[c])
    assert all(n == min(12, len(own) - before) for (own, before), (_, n) in zip(held[3], held[3][1:])) and len(held[3]) == 54


def test_conversations_without_an_id_are_one_and_long_ids_stay_exact(spark):
    long_id = 2**53 + 1
    rows = [(conv, turn, role, "made up words " * 20) for conv in (None, long_id, 3) for turn, role in enumerate(["user", "assistant"] * 3)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=100, history=30)
    found = {r.conv_id: r.n_turns for r in conversation_digests(windows).collect()}
    assert found == {None: 6, long_id: 6, 3: 6} and windows.count() > 3
