"""Hashed word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_letters = np.random.Generator(np.random.PCG64(20240607)).integers(
    1, 2**64 - 1, size=256, dtype=np.uint64)
_letters[ord("A"):ord("Z") + 1] = _letters[ord("a"):ord("z") + 1]
_is_word_byte = np.ones(256, dtype=np.int8)
_is_word_byte[list(_SEPARATORS)] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and partitions of them look random."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, from 0 on."""
    table = _tables.get(base)
    if table is None or len(table) < count:
        table = np.full(max(1 << 16, 2 * count), base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = table = np.multiply.accumulate(table)
    return table[:count]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word; A-Z count as a-z, words end at ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _is_word_byte[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_letters[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        total = total * np.uint64(BASE) + words[offset:offset + count]
    return np.unique(mix(total + np.uint64(width)))
