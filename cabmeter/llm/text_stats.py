"""Counts that describe the quality of one text, shared by the quality rules and the classifier."""

from __future__ import annotations

import numpy as np

from cabmeter.llm.text import SPACED_WORD, byte_set, pieces, shingle_hashes, word_edges, word_hashes

#: Symbols that rarely stand in prose: # * $ % & | < >
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUATION = byte_set((0x80, 0xBF))
_KINDS = {
    "symbols": SYMBOLS,
    "upper": byte_set((0x41, 0x5A)),
    "digits": byte_set((0x30, 0x39)),
    "letters": byte_set((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0xFF)),
    "marks": byte_set((0x21, 0x21), (0x3F, 0x3F)),
    "continuation": _CONTINUATION,
}
#: The columns of text_stats, in order.
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_letters", "n_marks", "n_doubled_words")


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs twice or more, its first place included."""
    if len(words) <= width:
        return 0
    windows = shingle_hashes(words, width)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    starts = np.zeros(len(windows), bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    np.add.at(found, np.flatnonzero(starts), 1)
    np.add.at(found, np.flatnonzero(starts) + width, -1)
    return int((np.cumsum(found[:-1]) > 0).sum())


def text_stats(text: bytes | None) -> tuple[int, ...]:
    """The counts named in STATS; all 0 for a null or empty text.

    Words end at white space, lines at a line break. A line counts if it has a word,
    and as repeated if an earlier line is equal. Characters are code points.
    """
    text = text or b""
    totals = np.zeros(256, np.int64)

    for _, data in pieces(text, SPACED_WORD):
        totals += np.bincount(data, minlength=256)
    spaces = totals[~SPACED_WORD].sum()
    of = {name: int(totals[table].sum()) for name, table in _KINDS.items()}
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), int(len(text) - spaces - of["continuation"]), of["symbols"], len(lines) - len(set(lines)), repeated_words(words),
        len(lines), of["upper"], of["digits"], of["letters"], of["marks"], int((words[1:] == words[:-1]).sum()),
    )
