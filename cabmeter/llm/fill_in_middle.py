"""Fill-in-the-middle examples: a middle part of a text moves behind its rest, and back.

A text is cut at two tokens into prefix, middle and suffix. Each part gets a sentinel in
front, and two neighbouring blocks change places within the same buffer by three
reversals. The inverse rotation restores the text exactly.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import PIECE_BYTES, byte_set, map_texts

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
#: Text as it was; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
_CONTINUATION = byte_set((0x80, 0xBF))
_SWAP_BYTES = 1 << 16


def token_starts(text: bytes) -> Iterator[np.ndarray]:
    """Byte offsets of the tokens, a piece of the text at a time.

    A token is a run of the letters A-Z and a-z, or any other single character.
    """
    data, after_letter = np.frombuffer(text, np.uint8), False
    for offset in range(0, len(data), PIECE_BYTES):
        piece = data[offset : offset + PIECE_BYTES]
        letter = _LETTERS[piece]
        inside = _CONTINUATION[piece]
        inside[1:] |= letter[1:] & letter[:-1]
        inside[0] |= after_letter and letter[0]
        after_letter = letter[-1]
        yield offset + np.flatnonzero(~inside)


def token_offset(text: bytes, token: int) -> int:
    """Where the token with this number starts; the end of the text for the one after the last."""
    for starts in token_starts(text):
        if token < len(starts):
            return int(starts[token])
        token -= len(starts)
    return len(text)


def _reverse(data: np.ndarray, start: int, end: int) -> None:
    while end - start > 1:
        size = min(_SWAP_BYTES, (end - start) // 2)
        left = data[start : start + size][::-1].copy()
        data[start : start + size] = data[end - size : end][::-1]
        data[end - size : end] = left
        start, end = start + size, end - size


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchanges the neighbouring blocks [start, middle) and [middle, end) in place."""
    data = np.frombuffer(buffer, np.uint8)
    for block in ((start, middle), (middle, end), (start, end)):
        _reverse(data, *block)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with its middle, the bytes from ``first`` to ``second``, moved to the end."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes | bytearray:
    """The text that rearrange() was given; a plain one is returned as it is."""
    if form == PLAIN:
        return output
    buffer, size = bytearray(output), len(output)
    suffix = buffer.find(SUFFIX)
    other = buffer.find(MIDDLE if form == PSM else PREFIX, suffix)
    middle = suffix if form == PSM else buffer.find(MIDDLE, other) - other
    rotate(buffer, suffix, other, size)
    for at in (size - (other - suffix), middle, 0):
        del buffer[at : at + len(PREFIX)]
    return buffer


def _characters(text: bytes, start: int, end: int) -> int:
    data = np.frombuffer(text, np.uint8)[start:end]
    return len(data) - sum(int(_CONTINUATION[data[i : i + PIECE_BYTES]].sum()) for i in range(0, len(data), PIECE_BYTES))


def make_example(text: bytes | None, doc_id: str | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """(tokens, form, characters in prefix, characters in middle, output) for one text."""
    text = text or b""
    tokens = sum(map(len, token_starts(text)))
    one, other, chosen, order = struct.unpack_from(">4I", hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest())
    if not text or any(s in text for s in SENTINELS) or chosen % 100 >= percent:
        return tokens, PLAIN, None, None, text
    form = SPM if order % 100 < spm_percent else PSM
    first, second = (token_offset(text, n) for n in sorted((one % (tokens + 1), other % (tokens + 1))))
    return tokens, form, _characters(text, 0, first), _characters(text, first, second), rearrange(text, first, second, form)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, spm_percent: int = 20
) -> DataFrame:
    """One training example per row: ``id_col``, n_tokens, form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix
    first. Cuts and form depend only on the seed and the id, so equal rows and reruns give
    equal examples; a null id draws as an empty one. Texts that are null, empty or hold a
    sentinel stay plain, without counts of characters; null becomes empty. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.col(id_col).cast("string").alias("_draw"))
    fields = [("n_tokens", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def work(texts, ids):
        made = [make_example(t, i, seed, percent, spm_percent) for t, i in zip(texts, ids, strict=True)]
        *counts, outputs = zip(*made, strict=True) if made else [[]] * 5
        return [*counts, [bytes(o) for o in outputs]]

    return map_texts(rows, "_text", fields, lambda: work, also=("_draw",))


def restore_texts(examples: DataFrame, output_col: str = "output", form_col: str = "form", text_col: str = "text") -> DataFrame:
    """Replaces the output of fill_in_middle() by the original text; other columns stay."""
    return map_texts(
        examples.withColumn("_form", F.col(form_col)), output_col, [(text_col, pa.string())],
        lambda: lambda outputs, forms: [[bytes(restore(o, f)) for o, f in zip(outputs, forms, strict=True)]], also=("_form",),
    )
