"""Word spans and rolling hashes over whole Arrow text columns.

The text operators cut documents into words by byte classes: every separator they
use is an ASCII character, so UTF-8 can be split without decoding it. A slice of
documents is handled as one byte array, and all word positions, word hashes and
n-gram hashes of the slice come from a few array passes instead of a loop over words.

Memory is about 60 bytes for each byte of the slice; a slice holds ``SLICE_BYTES`` of
text, or one document if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_ODD, -1, 1 << 64)
_POWERS = {}


def byte_class(outside: str) -> np.ndarray:
    """A table over the 256 byte values: False for the characters of ``outside``, True for the rest."""
    table = np.ones(256, bool)
    table[np.frombuffer(outside.encode("latin-1"), np.uint8)] = False
    return table


#: Words are runs of anything but blanks, tabs and line ends.
BLANK_SEPARATED = byte_class(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Byte values with A-Z in lower case.
LOWER_ASCII = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) of a text column that hold about ``limit`` bytes each."""
    _, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 offsets of the texts. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2**64; kept between calls."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range; equal contents give equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), _ODD), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of documents, in reading order."""

    data: np.ndarray  #: bytes of all documents
    texts: np.ndarray  #: offsets of the documents in ``data``
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    docs: np.ndarray  #: offsets of the documents in the words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.docs)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        return range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def room(self) -> np.ndarray:
        """For each word, how many words its document has from there on, itself included."""
        return np.repeat(self.docs[1:], self.counts) - np.arange(len(self.starts))


def find_words(column: pa.Array, inside: np.ndarray = BLANK_SEPARATED, fold: np.ndarray | None = None,
               cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Cut every text of ``column`` into maximal runs of the bytes marked in ``inside``, after mapping bytes by ``fold``.

    ``cut`` also ends a word between any byte marked in its first table and a next one marked in its second.
    """
    data, texts = text_bytes(column)
    if fold is not None:
        data = fold[data]
    mask = np.zeros(len(data) + 2, bool)
    mask[1:-1] = inside[data]
    edge = mask[1:] != mask[:-1]  # between byte i - 1 and byte i
    starts, ends = edge & mask[1:], edge & mask[:-1]
    joints = texts[1:-1]  # two words that touch where one document ends and the next begins
    joints = joints[mask[joints] & mask[joints + 1]]
    starts[joints] = ends[joints] = True
    if cut and len(data):
        between = np.flatnonzero(cut[0][data[:-1]] & cut[1][data[1:]]) + 1
        starts[between] = ends[between] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


def ngram_hashes(words: np.ndarray, room: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``n`` words of one document follow, and the hashes of those n-grams."""
    at = np.flatnonzero(room >= n)
    return at, range_hashes(words, at, at + n) if len(at) else np.zeros(0, np.uint64)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any of the half-open ranges."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, ends, 1)
    return np.cumsum(steps[:-1]) > 0


class HashSet:
    """A fixed set of 64-bit hashes that arrays are tested against."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        size = 1 << max(16, int(len(self.values) * 16).bit_length())
        self.mask, self.seen = np.uint64(size - 1), np.zeros(size, bool)
        self.seen[self.values & self.mask] = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = self.seen[values & self.mask]
        maybe = np.flatnonzero(found)
        at = np.searchsorted(self.values, values[maybe])
        found[maybe] = self.values[np.minimum(at, len(self.values) - 1)] == values[maybe] if len(self.values) else False
        return found
