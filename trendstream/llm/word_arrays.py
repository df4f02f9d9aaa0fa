"""Hashed words of whole Arrow batches of text, computed with numpy.

Every operator that compares texts by words needs the words of each text as
numbers.  ``hashed_words`` finds and hashes the words of a batch in a few array
passes over its UTF-8 bytes, without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at a time: bounds memory to a few dozen MB whatever the texts' length.
PIECE_BYTES = 1 << 20

# An odd multiplier that is 3 modulo 8, so that differences of its powers keep few factors of two.
_BASE = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any bits serve as a hash."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes make up words; with ``fold_case``, A-Z count as a-z.

    Separators are ASCII characters, so bytes decide: every byte of a
    multi-byte character is 0x80 or more and belongs to a word.
    """

    def __init__(self, separators: str, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[np.frombuffer(separators.encode("ascii"), np.uint8)] = False
        self.values = mix(np.arange(1, 257))
        if fold_case:
            self.inside[65:91] = self.inside[97:123]
            self.values[65:91] = self.values[97:123]
        self.values[~self.inside] = 0


_WHITE = "\t\n\v\f\r "
#: Words are runs of anything but white space.
SPACED = WordRule(_WHITE)
SPACED_FOLDED = WordRule(_WHITE, fold_case=True)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC_FOLDED = WordRule(
    "".join(chr(c) for c in range(128) if not chr(c).isalnum()), fold_case=True)


class Words(NamedTuple):
    """The words of a batch in order: hash, index of the text, and the byte range of each word
    in its text's UTF-8 form."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its texts in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def _pieces(data: np.ndarray, offsets: np.ndarray,
            inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that cut no word in two."""
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        size = PIECE_BYTES
        while True:
            high = min(low + size, end)
            if high == end:
                break
            gaps = np.flatnonzero(~inside[data[low:high]])
            text_start = int(offsets[np.searchsorted(offsets, high, "right") - 1])
            cut = max(low + int(gaps[-1]) + 1 if gaps.size else low, text_start)
            if cut > low:
                high = cut
                break
            size *= 2  # one word fills the whole piece
        yield low, high
        low = high


def hashed_words(texts: pa.Array, rule: WordRule) -> Words:
    """Every word of every text of a batch."""
    data, offsets = text_bytes(texts)
    found = []
    for low, high in _pieces(data, offsets, rule.inside):
        piece = data[low:high]
        inside = rule.inside[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        bounds = np.unique(offsets[np.searchsorted(offsets, low, "right"):
                                   np.searchsorted(offsets, high)]) - low
        first[bounds] = inside[bounds]
        last[bounds - 1] = inside[bounds - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not start.size:
            continue
        # A word's hash is the sum of its bytes' values times the base's powers by position.
        lengths = np.diff(start, append=len(piece))
        place = np.arange(start[0], len(piece)) - np.repeat(start, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        hashes = np.add.reduceat(rule.values[piece[start[0]:]] * powers[place], start - start[0])
        text = np.searchsorted(offsets, start + low, "right") - 1
        found.append((mix(hashes), text, start + low - offsets[text], end + low - offsets[text]))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    return Words(*(np.concatenate(x) for x in zip(*found, strict=True)))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one text, and the index of each
    run's first word."""
    n = max(0, len(words.hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * _BASE + words.hashes[i:i + n]
    within = np.flatnonzero(words.text[:n] == words.text[size - 1:size - 1 + n])
    return mix(runs[within]), within


def text_slices(batch: pa.RecordBatch, column: str,
                most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``most_bytes`` together (one text at least)."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high
