"""Vectorised word and shingle hashes of whole texts, for operators that run in Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  A shingle is a run of
``width`` words; a text with fewer words is one shingle, a text without words
has none.  Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
STEP = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.int64).astype(U64)
_BYTE[65:91] = _BYTE[97:123]


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column, without copying; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return (data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    back = pow(STEP, -1, 2**64)
    return tuple(np.cumprod(np.array([1] + [r] * size, U64)) for r in (STEP, back))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text's bytes, in text order."""
    if not len(data):
        return np.zeros(0, U64)
    edges = np.flatnonzero(np.diff(_WHITE[data].view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(17, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def joined(words: np.ndarray, offsets) -> np.ndarray:
    """A hash for every position of the words at ``offsets`` from it, order included."""
    size = max(0, len(words) - max(offsets))
    total = np.zeros(size, U64)
    for k, at in enumerate(offsets):
        turn = U64(7 * k + 1)
        part = words[at : at + size]
        total = total * U64(STEP) + ((part << turn) | (part >> (U64(64) - turn)))
    return mixed(total)


def shingles(data: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text's bytes, ascending."""
    words = word_hashes(data)
    if not len(words):
        return words
    found = joined(words, range(min(width, len(words))))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
