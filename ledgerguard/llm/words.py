"""Vectorized word and shingle hashes over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All hashes are 64 bits wide, depend on the bytes
alone, and are the same on every machine, so that tasks can compare them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 19
_LONG_WORD = 48
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD95, 0xA0761D6478BD642F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2^64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES) + 1
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_bytes = _Powers(_BYTE_BASE)
_words = [_Powers(b) for b in _WORD_BASES]
_space = np.zeros(256, bool)
_space[list(SPACES)] = True
_exact = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_folded = _exact.copy()
_folded[ord("A") : ord("Z") + 1] = _exact[ord("a") : ord("z") + 1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values modulo 2^64."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the row number of the first text, the bytes of the run, and the
    offsets of its texts in them.  A NULL text is empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a run of texts, and the byte after its last."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    word = ~_space[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1] | begins[1:-1]
    end[:-1] &= ~word[1:] | begins[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of each given word.  With ``fold_case``, A-Z count as a-z."""
    up, down = _bytes.upto(len(data))
    sums = running_sums((_folded if fold_case else _exact)[data] * up[: len(data)])
    lengths = ends - starts
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + lengths.astype(np.uint64))
    for i in np.flatnonzero(lengths > _LONG_WORD):  # sums of powers are weak hashes of long repetitive words
        raw = data[starts[i] : ends[i]].tobytes()
        raw = raw.lower() if fold_case else raw
        hashes[i] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little")
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a run of texts, and where each text's words begin."""
    starts, ends = find_words(data, offsets)
    return hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, offsets)


def hash_windows(hashes: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word.

    Runs cross from one text to the next; the caller leaves those out.
    ``family`` 0 and 1 give independent hashes.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _words[family].upto(len(hashes))
    sums = running_sums((mix(hashes) if family else hashes) * up[: len(hashes)])
    return mix((sums[size:] - sums[:n]) * down[:n])


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which words of a run of texts begin a window that ends in the same text."""
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    return room >= size
