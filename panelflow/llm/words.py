"""Words of whole text batches as numpy arrays.

Every function works on one Arrow array of strings at a time: the words of all its texts are
found and hashed with array operations over the UTF-8 bytes, so no Python loop runs over words.
Two words are equal when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes between words: space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes between words made of letters, digits and everything beyond ASCII.
PUNCTUATION = ~(
    np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
    | (np.arange(256) >= 0x80)
)
#: Lower case of A-Z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_CODES = np.random.default_rng(20240804).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """Words of a batch, in order: first and end byte in `data`, text number and hash of each."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_start) - 1

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], texts: int = 2000, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `texts` rows, and of `size` bytes of column `text` unless one text is longer.

    Arrays over the bytes and words of a batch take many times its own size.
    """
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = min(start + texts, max(start + 1, int(np.searchsorted(total, before + size, side="right"))))
            yield batch.slice(start, end - start)
            start = end


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Words of texts: runs of bytes that are not in `gaps`. With `lower`, A-Z equal a-z in the hashes."""
    data, at = text_bytes(texts)
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    border = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[border] = inside[border]
    last[border - 1] = inside[border - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(at, start, side="right") - 1
    return Words(data, at, start, end, text, hash_ranges(data, start, end, lower))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of the bytes of each range; depends on nothing outside the range."""
    out = np.empty(len(start), np.uint64)
    step = 1 << 20  # bytes at once, so that intermediate arrays stay in the processor's cache
    codes = _CODES[LOWER] if lower else _CODES
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + step, side="right")))
        a, b = int(start[lo]), int(end[hi - 1])
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * powers(_BASE, b - a), out=total[1:])
        s, e = start[lo:hi] - a, end[lo:hi] - a
        out[lo:hi] = (total[e] - total[s]) * powers(_INVERSE, b - a + 1)[s]
        lo = hi
    return mix(out + (end - start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of `size` words; a text with fewer words gives one run."""
    n = len(words.hash)
    counts = words.per_text()
    begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + words.hash[k : k + len(total)])
    whole = words.text[: len(total)] == words.text[size - 1 :] if len(total) else np.zeros(0, bool)
    text, value = words.text[: len(total)][whole], total[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            rest[more] = mix(rest[more] * np.uint64(_BASE) + words.hash[begin[short[more]] + k])
        rest = mix(rest + counts[short].astype(np.uint64))
        text, value = np.concatenate([text, short]), np.concatenate([value, rest])
    return text, value
