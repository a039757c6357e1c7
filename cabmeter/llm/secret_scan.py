"""Secrets in free text: credential patterns, and stretches of random-looking characters.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Beyond them, a window slides over every long candidate string and
keeps the counts of its characters up to date as one enters and one leaves;
where its Shannon entropy is high for the string's character class, the text is
taken for a secret, unless an allow-list pattern explains it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import map_texts

#: kind, pattern, group whose length counts, least length. Only ASCII letters match in either case.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Whole strings that look random and are no secrets: UUIDs and checksums of packages.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?:sha(?:1|256|384|512)|md5)[-=].*",
)
#: Alphabets and placeholders. They explain the part between separators that has them, not a whole path.
PLACEHOLDER = re.compile(r"abcdefghij|0123456789|example|placeholder|x{6}", re.IGNORECASE)
PART = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``pattern`` are suspect where a window's entropy reaches ``bits``."""

    name: str
    pattern: str
    bits: float


#: The first class that fits a candidate judges it. Words and numbers alone are no candidates.
CLASSES = (
    CharacterClass("digits", r"[0-9+/_=-]+", math.inf),
    CharacterClass("hex", r"(?:[0-9a-f]+|[0-9A-F]+)", 3.0),
    CharacterClass("lower", r"(?=.*[0-9])[a-z0-9+/_=-]+", 3.8),
    CharacterClass("upper", r"(?=.*[0-9])[A-Z0-9+/_=-]+", 3.8),
    CharacterClass("mixed", r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+", 3.8),
)
WINDOW = 20


def high_entropy_runs(text: str, bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged (start, end) stretches whose windows have at least ``bits`` bits a character.

    With counts c in a window of w characters the entropy is log2(w) - sum(c log2 c) / w,
    so a step changes at most two terms of the sum.
    """
    weigh = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total, runs = 0.0, []
    for i, c in enumerate(text):
        total += weigh[counts[c] + 1] - weigh[counts[c]]
        counts[c] += 1
        start = i + 1 - window
        if start < 0:
            continue
        if math.log2(window) - total / window >= bits - 1e-9:
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], i + 1
            else:
                runs.append((start, i + 1))
        old = text[start]
        counts[old] -= 1
        total += weigh[counts[old]] - weigh[counts[old] + 1]
    return runs


def covered(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` (by start) cover together, in order and apart."""
    merged: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def outside(start: int, end: int, known: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """The parts of a stretch outside the ``known`` ones, see covered(), that have ``least`` characters or more."""
    parts, at = [], bisect_right(known, start, key=itemgetter(1))
    while at < len(known) and known[at][0] < end:
        parts.append((start, known[at][0]))
        start, at = known[at][1], at + 1
    return [(s, e) for s, e in [*parts, (start, end)] if e - s >= least]


class SecretScanner:
    """Finds the secrets of one text at a time."""

    def __init__(self, classes=CLASSES, allowed=ALLOWED, window: int = WINDOW):
        self.classes = [(c.name, re.compile(c.pattern), c.bits) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None
        self.window = window

    def patterns(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) of the credential patterns, by start and then in their listed order."""
        found = []
        for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    found.append((m.start(), rank, m.end(), kind))
        return [(start, end, kind) for start, _, end, kind in sorted(found)]

    def candidates(self, text: str) -> Iterator[re.Match]:
        """Strings to judge; of one with a placeholder, the other parts, each by itself."""
        for m in CANDIDATE.finditer(text):
            if self.allowed and PLACEHOLDER.search(m.group()):
                yield from (part for part in PART.finditer(text, *m.span()) if not PLACEHOLDER.search(part.group()))
            else:
                yield m

    def entropy(self, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """High-entropy stretches, without what the ``known`` spans (by start) cover of them."""
        found, hidden = [], covered(known)
        for m in self.candidates(text):
            word = m.group()
            if word.isalpha():
                continue
            bits = next((bits for _, pattern, bits in self.classes if pattern.fullmatch(word)), math.inf)
            if bits == math.inf or self.allowed and self.allowed.fullmatch(word):
                continue
            for start, end in high_entropy_runs(word, bits, self.window):
                rest = outside(m.start() + start, m.start() + end, hidden, self.window)
                found += [(s, e, "entropy") for s, e in rest]
        return found


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scanner: SecretScanner | None = None) -> DataFrame:
    """The secrets of every whole text as columns of their kinds and places.

    Returns ``id_col``; n_assign, n_access, n_hex and n_entropy; base_spans, the
    pattern matches as ``kind:start:end`` in code points (end exclusive), joined by
    commas; and spans, the same with the high-entropy stretches added in order.
    Every row gives one row; null and empty texts have no spans; other columns are
    not read.
    """
    scanner = scanner or SecretScanner()
    kinds = [kind for kind, *_ in PATTERNS]
    fields = [(f"n_{kind}", pa.int64()) for kind in [*kinds, "entropy"]] + [("base_spans", pa.string()), ("spans", pa.string())]

    def worker():
        def work(texts):
            rows = []
            for raw in texts:
                text = (raw or b"").decode()
                base = scanner.patterns(text)
                more = scanner.entropy(text, base)
                every = sorted(base + more, key=lambda s: s[0]) if more else base
                shown = [",".join(f"{kind}:{start}:{end}" for start, end, kind in spans) for spans in (base, every)]
                count = Counter(kind for *_, kind in every)
                rows.append([*(count[k] for k in [*kinds, "entropy"]), *shown])
            return list(zip(*rows, strict=True)) if rows else [[] for _ in fields]

        return work

    return map_texts(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", fields, worker)
