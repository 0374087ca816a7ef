"""Words, word windows and lines of many texts at once, as numpy arrays over one Arrow batch.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``. Texts are read as the UTF-8 bytes
that Arrow holds, so no Python object is made per word; equal words (and windows, and lines) have equal
64-bit hashes. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that every range of them is a fair sample."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it (one more entry ends the last)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text (column 'text'), or one longer text."""
    for batch in batches:
        at = 0
        if batch.num_rows:
            _, offsets = text_bytes(batch.column("text"))
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, taken eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, buffer=padded.data, strides=(1,))
    left = ends - starts
    hashes = (eights[starts] & _KEEP[np.minimum(left, 8)]) * _ODD + left.astype(np.uint64)
    longer = np.flatnonzero(left > 8)
    at = 8
    while len(longer):
        more = eights[starts[longer] + at] & _KEEP[np.minimum(left[longer] - at, 8)]
        hashes[longer] = (mix(hashes[longer]) + more) * _ODD
        at += 8
        longer = longer[left[longer] > at]
    return mix(hashes)


@dataclass
class Words:
    """Words of a batch in order: byte spans, hashes, and for text i the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: pa.Array, lower: bool = False, in_word: Callable[[np.ndarray], np.ndarray] = lambda data: ~SPACE[data]) -> Words:
    """The words of each text; with ``lower``, after A-Z became a-z. ``in_word`` tells which bytes belong to words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = in_word(data)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; ``index[i]`` words start at the i-th such run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text_of = words.text_of
    whole = np.flatnonzero(text_of[:n] == text_of[size - 1 :])
    total = np.zeros(len(whole), np.uint64)
    for j in range(size):
        total = total * _ODD + words.hashes[whole + j]
    return mix(total), whole
