"""Splits whole Arrow batches of texts into words with NumPy and gives every word a 64-bit hash.

Words are runs of bytes of one class; no class splits a UTF-8 character, so bytes give the same words
as characters do. A-Z are lower-cased first. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BYTES = np.arange(256)
#: Everything but ASCII white space: [^\x20\x09-\x0D].
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
#: Digits, lower-case letters and all that is not ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F], after lower-casing.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some neighbouring rows of a batch, in order."""

    first_row: int
    #: Row r of these has the words splits[r] to splits[r + 1].
    splits: np.ndarray
    hashes: np.ndarray
    #: Lower-cased bytes of the rows, and where each word starts and ends in them.
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column, null as empty, and the n + 1 offsets of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, in_word: np.ndarray) -> Iterator[Words]:
    """The words of all rows, in chunks of about a megabyte; a longer text makes a chunk of its own."""
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield _split(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], in_word)
        row = last


def _split(first_row: int, raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    text = FOLD[raw]
    inside = in_word[text]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(text))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(first_row, np.searchsorted(starts, offsets), _hash(text, starts, ends), text, starts, ends)


def _hash(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over stretches that the power tables cover."""
    if len(text) <= CHUNK_BYTES:
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[text] * _UP[: len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _DOWN[starts])
    up, down = _powers(_BASE, len(text)), _powers(_INVERSE, len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[text] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of size neighbouring words of one text; a shorter text is one run, none has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    return mix(out)
