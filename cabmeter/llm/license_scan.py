"""License detection by ordered rules: patterns behind keywords, the stronger rule first.

Texts are compared as words: A-Z in lower case, everything but letters, digits and
characters outside ASCII as one space. A rule's pattern runs only over texts that hold
the rule's keywords. Where detections overlap, one that lies within another of a stronger
or equal rule is dropped, so that "GNU General Public License, version 3" is found as that
version and not as an unknown one too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import LETTER_WORD, map_texts


class Rule(NamedTuple):
    """A pattern of words and what it tells. Lower levels are stronger."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    level: int
    certainty: float


#: Phrases that are always reported, whatever else covers them: words, label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Stands after the pattern of a version that a text may leave out.
OPTIONAL = " or none"

#: License: (keyword, its name, its version). Names and versions are patterns over words.
FAMILIES = {
    "apache-1.1": ("apache", "apache(?: software)?", "1 1"),
    "apache-2.0": ("apache", "apache(?: software)?", "2(?: 0)?"),
    "mit": ("mit", "(?:mit|expat|mit x11)", ""),
    "mit-0": ("mit", "mit(?: no attribution| 0)", ""),
    "bsd-2-clause": ("bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)", ""),
    "bsd-3-clause": ("bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)", ""),
    "bsd-4-clause": ("bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)", ""),
    "bsd": ("bsd", "bsd(?: style)?", ""),
    "gpl-1.0": ("gnu", "gnu (?:gpl|general public)", "1(?: 0)?"),
    "gpl-2.0": ("gnu", "gnu (?:gpl|general public)", "2(?: 0)?"),
    "gpl-3.0": ("gnu", "gnu (?:gpl|general public)", "3(?: 0)?"),
    "lgpl-2.1": ("gnu", "gnu (?:lgpl|lesser general public|library general public)", "2(?: [01])?"),
    "lgpl-3.0": ("gnu", "gnu (?:lgpl|lesser general public)", "3(?: 0)?"),
    "lgpl": ("gnu", "gnu (?:lgpl|lesser general public|library general public)", ""),
    "agpl-3.0": ("gnu", "gnu (?:agpl|affero general public)", "3(?: 0)? or none"),
    "gfdl-1.3": ("gnu", "gnu (?:fdl|free documentation)", "1 3"),
    "gfdl": ("gnu", "gnu (?:fdl|free documentation)", ""),
    "mpl-1.1": ("mozilla", "mozilla public", "1 1"),
    "mpl-2.0": ("mozilla", "mozilla public", "2(?: 0)?"),
    "epl-1.0": ("eclipse", "eclipse public", "1(?: 0)?"),
    "epl-2.0": ("eclipse", "eclipse public", "2(?: 0)?"),
    "eupl-1.2": ("european", "european union public", "1 2 or none"),
    "cddl-1.0": ("distribution", "common development and distribution", "1(?: 0)? or none"),
    "cpl-1.0": ("common", "common public", "1(?: 0)? or none"),
    "artistic-2.0": ("artistic", "artistic", "2(?: 0)?"),
    "artistic": ("artistic", "artistic", ""),
    "bsl-1.0": ("boost", "boost(?: software)?", "1(?: 0)? or none"),
    "busl-1.1": ("business", "business source", "1 1 or none"),
    "isc": ("isc", "isc", ""),
    "zlib": ("zlib", "zlib(?: libpng)?", ""),
    "psf-2.0": ("python", "python software foundation", "2(?: 0)? or none"),
    "php-3.01": ("php", "php", "3 01 or none"),
    "ofl-1.1": ("sil", "sil open font", "1 1 or none"),
    "odbl-1.0": ("database", "(?:odc )?open database", "1 0 or none"),
    "odc-by-1.0": ("attribution", "(?:odc|open data commons) attribution", "1 0 or none"),
    "ogl-uk-3.0": ("government", "open government", "3 0 or none"),
    "upl-1.0": ("universal", "universal permissive", "1 0 or none"),
    "ms-pl": ("microsoft", "microsoft public", ""),
    "ms-rl": ("microsoft", "microsoft reciprocal", ""),
    "osl-3.0": ("open", "open software", "3 0"),
    "afl-3.0": ("academic", "academic free", "3 0 or none"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", ""),
    "postgresql": ("postgresql", "postgresql", ""),
    "vim": ("vim", "vim", ""),
    "openssl": ("openssl", "openssl", ""),
    "wtfpl": ("wtfpl", "wtfpl", ""),
    "cc-by-nc-nd": ("cc", "cc by nc nd", "[1-4] [05] or none"),
    "cc-by-nc-sa": ("cc", "cc by nc sa", "[1-4] [05] or none"),
    "cc-by-nc": ("cc", "cc by nc", "[1-4] [05] or none"),
    "cc-by-nd": ("cc", "cc by nd", "[1-4] [05] or none"),
    "cc-by-sa": ("cc", "cc by sa", "[1-4] [05] or none"),
}

#: Sentence around a license's {name} and {version}: (keyword, pattern, level, certainty).
SENTENCES = (
    ("under", "(?:licensed|released|distributed|available|published|provided|redistributed|covered|used) (?:by us )?under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?{version}", 1, 0.95),
    ("under", "(?:subject to|governed by|made available under|dual licensed under) (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?{version}", 1, 0.95),
    ("identifier", "spdx license identifier {name}(?: only| or later)?{version}", 1, 1.0),
    ("copy", "(?:copy of|see|read|accept|agree to) the {name} licen[cs]e{version}", 2, 0.8),
    ("licen", "{name} licen[cs]e{version}", 3, 0.7),
)

#: License: (keyword, words of its text or address that no other license has).
NOTICES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of .{1,80}? may be used to endorse or promote products"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("apache-2.0", "apache", "(?:www )?apache org licenses license 2 0"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("gpl", "foundation", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "gnu", "gnu org licenses gpl(?: [123] 0)?"),
    ("lgpl", "gnu", "gnu org licenses (?:old licenses )?lgpl(?: [23] [01])?"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc-by", "attribution", "creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(?:ative|ate)s(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("public-domain", "domain", "(?:released into|dedicated to|placed in|in) the public domain"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "reproduced", "(?:may|must) not be reproduced(?: or distributed)? without (?:the )?(?:prior )?(?:written )?permission"),
    ("proprietary", "unauthori", "unauthori[sz]ed (?:copying|reproduction|distribution|use) .{0,60}?(?:is )?(?:strictly )?prohibited"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
)


@lru_cache(maxsize=1)
def standard_rules() -> tuple[Rule, ...]:
    """All rules, the strongest first: texts of licenses, then sentences around each license's name."""
    made = [Rule(label, pattern, (keyword,), 3 if label == "copyright" else 0, 0.3 if label == "copyright" else 1.0) for label, keyword, pattern in NOTICES]
    for label, (keyword, name, version) in FAMILIES.items():
        number = f"(?:(?: version| v)? {version.removesuffix(OPTIONAL)})" if version else ""
        number += "?" if version.endswith(OPTIONAL) else ""
        for gate, sentence, level, certainty in SENTENCES:
            made.append(Rule(label, sentence.format(name=name, version=number), (gate, keyword), level, certainty))
    return tuple(sorted(made, key=lambda rule: rule.level))


def words_of(text: bytes) -> bytes:
    """The text's words in lower case, each with one space before it and one after the last."""
    return re.sub(b"  +", b" ", b" " + text.translate(_AS_WORDS) + b" ")


_AS_WORDS = bytes(ord(chr(b).lower()) if b < 128 and LETTER_WORD[b] else b if LETTER_WORD[b] else 0x20 for b in range(256))


def without_contained(found: np.ndarray) -> np.ndarray:
    """Which (start, end, level) detections stay: those within none of a stronger or equal level.

    Of equal intervals the strongest stays, on a tie the first.
    """
    stays = np.zeros(len(found), bool)
    starts, reach = np.zeros(0, int), np.zeros(0, int)
    for level in np.unique(found[:, 2]) if len(found) else ():
        here = np.flatnonzero(found[:, 2] == level)
        here = here[np.lexsort((here, -found[here, 1], found[here, 0]))]
        start, end = found[here, 0], found[here, 1]
        free = end > np.append(-1, np.maximum.accumulate(end)[:-1])
        if len(starts):
            before = np.searchsorted(starts, start, side="right") - 1
            free &= (before < 0) | (reach[before] < end)
        stays[here[free]] = True
        kept = np.flatnonzero(stays)
        kept = kept[np.argsort(found[kept, 0], kind="stable")]
        starts, reach = found[kept, 0], np.maximum.accumulate(found[kept, 1])
    return stays


class LicenseScanner:
    """Finds licenses in texts by a list of rules."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = [(r, tuple(k.encode() for k in r.keywords), re.compile(f" {r.pattern}(?= )".encode())) for r in rules]
        self.phrases = [(re.compile(f" {p}(?= )".encode()), p.encode(), label) for p, label in PHRASES.items()]

    def scan(self, text: bytes | None) -> tuple[int, list[int], list[str], list[str], float]:
        """(words, first word of every phrase, their labels, all labels, certainty) of one text."""
        words = words_of(text or b"")
        places, base = [], set()
        for pattern, phrase, label in self.phrases:
            if phrase in words:
                at = [m.start() for m in pattern.finditer(words)]
                places += at
                base |= {label} if at else set()
        seen, found, hits = {}, [], []
        for rule, keywords, pattern in self.rules:
            for keyword in keywords:
                if keyword not in seen:
                    seen[keyword] = keyword in words
                if not seen[keyword]:
                    break
            else:
                for match in pattern.finditer(words):
                    found.append((match.start(), match.end(), rule.level))
                    hits.append(rule)
        kept = [hits[i] for i in np.flatnonzero(without_contained(np.array(found, int).reshape(-1, 3)))] if found else []
        certainty = max([rule.certainty for rule in kept] + [0.7 if base else 0.0])
        numbers, number, last = [], 0, 0
        for at in sorted(places):
            number += words.count(b" ", last, at)
            numbers.append(number)
            last = at
        return max(words.count(b" ") - 1, 0), numbers, sorted(base), sorted(base | {rule.label for rule in kept}), certainty


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Iterable[Rule] | None = None) -> DataFrame:
    """Licenses named or quoted in every text.

    Returns for every row ``id_col``, n_words, phrase_words (the first word of every place
    of PHRASES, counted from 0), phrase_labels, labels (those of the rules too), and score,
    the certainty of the surest detection, 0 without any. Labels are sorted and differ.
    Null, empty and wordless texts have no words and no labels; repeated rows are judged
    alike; other columns are not read. ``rules`` replaces the standard rules.
    """
    rules = tuple(standard_rules() if rules is None else rules)
    fields = [
        ("n_words", pa.int64()), ("phrase_words", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ]

    def make_worker():
        scanner = LicenseScanner(rules)
        return lambda texts: list(zip(*map(scanner.scan, texts), strict=True)) or [[]] * len(fields)

    return map_texts(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", fields, make_worker)
