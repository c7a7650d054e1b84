"""Token ids of whole texts from a word-level BPE tokenizer file.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its words in order.  Each worker keeps the ids of words it
has met, which spares most calls of the tokenizer.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerguard.llm.words import find_words, hash_spans, text_slices

KEPT_WORDS = 1_000_000
END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _split_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make a comma or full stop that ends a word after a Latin letter a word of its own.

    The tokenizer separates them anyway, and far fewer distinct words remain.
    """
    last, before, lead = data[ends - 1], data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
    ascii_letter = (before | 32) - np.uint8(97) < 26
    accented = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7) & (ends - starts > 2)
    cut = np.flatnonzero(((last == 44) | (last == 46)) & (ends - starts > 1) & (ascii_letter | accented))
    marks = ends[cut] - 1
    return np.insert(starts, cut + 1, marks), np.insert(ends, cut, marks)


class _Numbers:
    """Numbers words as they come, and finds the numbers of many words at a time by their hashes."""

    def __init__(self, cells: int = 1 << 16):
        self.hashes, self.numbers, self.count = np.zeros(cells, np.uint64), np.full(cells, -1, np.int32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        found, rest, last = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), len(self.hashes) - 1
        at = (hashes & np.uint64(last)).astype(np.int64)
        while len(rest):
            number, same = self.numbers[at], self.hashes[at] == hashes[rest]
            found[rest[same]] = number[same]
            further = ~same & (number >= 0)
            rest, at = rest[further], at[further] + 1 & last
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Give new, distinct words the next numbers."""
        if 2 * (self.count + len(hashes)) > len(self.hashes):
            used = np.flatnonzero(self.numbers >= 0)
            known = self.hashes[used[np.argsort(self.numbers[used])]]
            self.__init__(1 << (4 * (len(known) + len(hashes))).bit_length())
            self.add(known)
        rest, last = np.arange(len(hashes)), len(self.hashes) - 1
        at = (hashes & np.uint64(last)).astype(np.int64)
        while len(rest):
            free = self.numbers[at] < 0
            self.numbers[at[free]] = self.count + rest[free]
            placed = self.numbers[at] == self.count + rest
            self.hashes[at[placed]] = hashes[rest[placed]]
            rest, at = rest[~placed], at[~placed] + 1 & last
        self.count += len(hashes)


class WordTokenizer:
    """Encodes texts with the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token is ordinary text
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        """Ids of one word.  A single run of Latin letters needs no normalizing, so the merges alone do."""
        if word.isascii() and word.isalpha():
            return [t.id for t in self.tokenizer.model.tokenize(word)]
        lower = word.lower()
        if lower.isalpha() and max(lower) < "ɐ":
            spelled = lower.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [self._encode_word(w) for w in words]
        self.known.add(hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(f) for f in found])])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, each followed by ``end_id``, and the offsets of the texts in them."""
        if self.known.count > KEPT_WORDS:
            self.forget()
        starts, ends = _split_marks(data, *find_words(data, offsets))
        codes, distinct = pd.factorize(hash_spans(data, starts, ends, fold_case=True))
        numbers = self.known.find(distinct)
        if len(new := np.flatnonzero(numbers < 0)):
            at = np.zeros(len(distinct), np.int64)
            at[codes] = np.arange(len(codes))
            words = [data[starts[i] : ends[i]].tobytes().lower().decode() for i in at[new]]  # lower-cased by the tokenizer too
            self._learn(distinct[new], words)
            numbers[new] = np.arange(self.known.count - len(new), self.known.count)
        word = numbers[codes]
        sizes = self.ends[word + 1] - self.ends[word]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[word] - before[:-1], sizes) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)


def encode_column(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of a text column in runs of whole texts: number of the first text, ids, offsets of the texts."""
    for first, data, offsets in text_slices(texts):
        yield first, *word_tokenizer(path).encode(data, offsets, end_id)
