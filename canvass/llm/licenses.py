"""License scans with ordered signature rules.

A text is reduced to lower-case words. A rule is a regular expression with a
keyword; its expression runs only on texts that hold the keyword. Rules are
ordered by how much they prove: a sentence of the license itself, an SPDX tag, a grant ("licensed under ..."), a
title ("... license, version 2"), a bare name. A detection inside the words of one
with the same or a higher place is dropped, so "gnu general public license"
inside a full grant counts once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.license_texts import SENTENCES

# Everything but digits, lower-case letters and bytes beyond ASCII parts words.
WORD_BYTES = bytes(c if c > 127 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, texts of which every mention holds one, names that mean nothing else, names that need a license or a version beside
# them, and the versions. White space parts words, and every text begins and ends with it.
LICENSES = [
    ("gpl", "gpl|gnu general", "gnu general public licen[cs]e|gnu gpl|gpl", "", "1 2 3"),
    ("lgpl", "lgpl|lesser general|library general", "gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl", "", "2 2.1 3"),
    ("agpl", "agpl|affero", "gnu affero general public licen[cs]e|gnu agpl|agpl", "", "1 3"),
    ("gfdl", "gfdl|free documentation", "gnu free documentation licen[cs]e|gfdl", "", "1.1 1.2 1.3"),
    ("apache", "apache| asl", "apache(?: software)?(?: public)? licen[cs]e", "apache|asl", "1 1.1 2"),
    ("mit", " mit |expat", "mit(?: x11)? licen[cs]e|expat licen[cs]e", "mit(?: x11)?", ""),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[cs]e)?|(?:simplified bsd|freebsd) licen[cs]e", "simplified bsd|freebsd", ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: licen[cs]e)?|(?:new|modified|revised) bsd licen[cs]e", "(?:new|modified|revised) bsd", ""),
    ("bsd-4-clause", "bsd", "bsd 4 clause(?: licen[cs]e)?|original bsd licen[cs]e", "original bsd", ""),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", "bsd(?: style)?", ""),
    ("mpl", " mpl|mozilla", "mozilla public licen[cs]e", "mpl", "1 1.1 2"),
    ("epl", " epl|eclipse", "eclipse public licen[cs]e", "epl", "1 2"),
    ("cpl", " cpl|common public", "common public licen[cs]e", "cpl", "1"),
    ("cddl", "cddl|common development", "common development and distribution licen[cs]e|cddl", "", "1 1.1"),
    ("eupl", "eupl|european union public", "european union public licen[cs]e|eupl", "", "1 1.1 1.2"),
    ("osl", " osl|open software", "open software licen[cs]e", "osl", "1 1.1 2 2.1 3"),
    ("afl", " afl|academic free", "academic free licen[cs]e", "afl", "1.1 1.2 2 2.1 3"),
    ("artistic", "artistic", "artistic licen[cs]e", "artistic", "1 2"),
    ("boost", " bsl|boost", "boost software licen[cs]e", "bsl", "1"),
    ("isc", " isc ", "isc licen[cs]e", "isc", ""),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", "zlib(?: libpng)?", ""),
    ("unlicense", "unlicense", "(?:the )?unlicense", "", ""),
    ("wtfpl", "wtfpl|do what the f", "do what the f[a-z]* you want to public licen[cs]e|wtfpl", "", "1 2"),
    ("ms-pl", " ms pl|microsoft public", "microsoft public licen[cs]e|ms pl", "", ""),
    ("ms-rl", " ms rl|microsoft reciprocal", "microsoft reciprocal licen[cs]e|ms rl", "", ""),
    ("python", " psf|python", "python software foundation licen[cs]e|(?:python|psf) licen[cs]e", "psf", "2"),
    ("php", " php", "php licen[cs]e", "php", "3 3.01"),
    ("ruby", "ruby licen", "ruby licen[cs]e", "", ""),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql", ""),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl", ""),
    ("w3c", "w3c", "w3c(?: software)? licen[cs]e", "w3c(?: software)?", ""),
    ("ofl", " ofl|open font", "(?:sil )?open font licen[cs]e", "ofl", "1 1.1"),
    ("odbl", "odbl|database licen", "open (?:data commons open )?database licen[cs]e|odbl", "", "1"),
    ("cc0", "cc0|creative commons zero", "cc0|creative commons zero", "", "1"),
    *[("cc-" + "-".join(parts.split()), " cc |creative commons",
       "(?:cc|creative commons) (?:" + parts + "|" + " ".join({"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial",
                                                           "nd": "no ?deriv(?:ative)?s?(?: works)?"}[p] for p in parts.split()) + ")", "", "1 2 2.5 3 4")
      for parts in ("by nc sa", "by nc nd", "by nc", "by nd", "by sa", "by")],
]
ARTICLE = "(?:the |an? )?"
# How a license is named, from the strongest proof to the weakest, with the certainty that it gives.
FORMS = [
    ("spdx licen[cs]e identifier {name}", "spdx", 1.0),
    ("(?:licen[cs]ed|released|distributed|available|published|provided)(?: [a-z]+)? under " + ARTICLE + "(?:terms (?:and conditions )?of " + ARTICLE
     + ")?{name}(?: international)?(?: licen[cs]e)?", " under ", 0.9),
    ("(?:terms|conditions) of " + ARTICLE + "{name}", " of ", 0.8),
    ("{name} licen[cs]e|licen[cs]e (?:is )?" + ARTICLE + "{name}", "licen", 0.7),
]
ALONE = 0.6
# Their versions are mostly those of a program, so a version does not make the short name a license.
PROGRAMS = ("php",)


@dataclass(frozen=True)
class Rule:
    """One signature: its place in the order, what it shows and when to try it."""

    place: int
    label: str
    certainty: float
    hint: str
    keywords: str
    pattern: re.Pattern


def signature_rules() -> list[Rule]:
    """Sentences of license texts, then every form of naming with every license and version, strongest form first, exact versions before none.

    Last come titles and names alone. There, a name that may mean something else needs a full version, such as 2.0.
    """
    rules = [Rule(i, label, 1.0, "", keyword, re.compile(f" (?:{sentence})(?= )")) for i, (label, keyword, sentence) in enumerate(SENTENCES)]
    for form, hint, certainty in [*FORMS, ("{name}", "", ALONE)]:
        for label, keywords, clear, unclear, versions in LICENSES:
            names = f"{clear}|{unclear}" if unclear else clear
            for version in [*reversed(versions.split()), ""]:
                number = version if "." in version or not version else f"{version}.0"
                tail = "(?: international)?(?: public)?(?: licen[cs]e)?(?: ?v(?:ersion)?)? ?" + version.replace(".", " ")
                name = f"(?:{names}){tail}(?: 0)?" if version else f"(?:{names})"
                if not hint:
                    name = f"(?:{clear})" + (f"{tail}(?: 0)?" if version else "")
                    if version and unclear and label not in PROGRAMS:
                        name += f"|(?:{unclear}){tail}" + " 0" * ("." not in version)
                pattern = re.compile(f" (?:{form.format(name=name)})(?= )")
                rules.append(Rule(len(rules), f"{label}-{number}" if version else label, certainty, hint, keywords, pattern))
    return rules


RULES = signature_rules()
HINTS = {rule.hint for rule in RULES}
KEYWORDS = {rule.keywords: rule.keywords.split("|") for rule in RULES}
SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def detections(text: str) -> list[tuple[int, int, Rule]]:
    """Detections of all rules in a text of single-spaced words, without those that a stronger or equal one contains."""
    found: list[tuple[int, int, Rule]] = []
    named = {keywords for keywords, words in KEYWORDS.items() if any(word in text for word in words)}
    if not named:
        return found
    hints = {hint for hint in HINTS if hint in text}
    # Where detections start, in order, and how far those up to each start reach.
    starts: list[int] = []
    reach: list[int] = []
    for rule in RULES:
        if rule.keywords in named and rule.hint in hints:
            own = [m.span() for m in rule.pattern.finditer(text)]
            new = [(a, b, rule) for a, b in own if not (before := bisect_right(starts, a)) or reach[before - 1] < b]
            if new:
                found += new
                spans = sorted(span[:2] for span in found)
                starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return found


def phrase_places(joined: bytes) -> list[tuple[int, str]]:
    """Word position and label of every place where a phrase's words stand one after another."""
    places = []
    for phrase, label in PHRASES.items():
        target = f" {phrase} ".encode()
        counted, words, at = 0, 0, joined.find(target)
        while at >= 0:
            words += joined.count(b" ", counted, at)
            places.append((words, label))
            counted, at = at, joined.find(target, at + 1)
    return sorted(places)


def scanned(texts: pd.Series) -> pd.DataFrame:
    """The scan of every text in an Arrow batch."""
    rows = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        base = phrase_places(joined)
        found = detections(joined.decode("utf-8", "replace"))
        own = {label for _, label in base}
        certainty = max([rule.certainty for _, _, rule in found] + [0.5] * bool(base), default=0.0)
        rows.append((len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                     ",".join(sorted(own)), ",".join(sorted(own | {rule.label for _, _, rule in found})), certainty))
    names = [field.split()[0] for field in SCAN.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named in every whole text: word count, phrase places, labels and the best certainty.

    Null and empty texts have no words, no labels and score zero. Repeated rows
    stay repeated and other columns are ignored.
    """
    return docs.select(F.col(id_col), F.pandas_udf(scanned, SCAN)(F.col(text_col)).alias("_scan")).select(id_col, "_scan.*")
