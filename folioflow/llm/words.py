"""Vectorised word splitting and hashing of whole Arrow text columns.

A column's UTF-8 bytes are handled as one numpy array, in runs of whole texts
of about 256 KB, so that memory stays bounded and no Python code runs per
word.  A word is a run of bytes other than white space (0x20, 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

RUN_BYTES = 1 << 18
#: Certain longer words defeat a polynomial hash, whatever its base.
_LONG = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Run:
    """The words of some whole texts: rows ``first`` to ``first + n`` of the column."""

    first: int
    n: int
    doc: np.ndarray  # row of each word, relative to ``first``
    hashes: np.ndarray  # 64-bit hash of each word
    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in them, and the end
    starts: np.ndarray  # where each word starts
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(size, base, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(base, 1 << max(19, int(size).bit_length()))
    return up[:size], down[:size]


def rolling(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Polynomial hash of each ``width`` consecutive values."""
    up, down = powers(base, len(values))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    n = max(0, len(values) - width + 1)
    return (total[width:width + n] - total[:n]) * down[:n]


def _letters() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


_LETTERS = _letters()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), at


def runs(column: pa.Array) -> Iterator[Run]:
    """Split and hash a text column's words, a bounded run of texts at a time."""
    data, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + RUN_BYTES, "right")) - 1)
        piece, offsets = data[at[first]:at[last]], at[first:last + 1] - at[first]
        letter = ~_SPACE[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[offsets] = True
        inside = np.concatenate([[False], letter, [False]])
        starts = np.flatnonzero(letter & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(letter & (~inside[2:] | edge[1:])) + 1
        up, down = powers(int(_BASE), len(piece) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[piece] * up[:-1], dtype=np.uint64)])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts > _LONG).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(piece[starts[i]:ends[i]].tobytes())
        yield Run(first, last - first, np.searchsorted(offsets, starts, "right") - 1, hashes,
                  piece, offsets, starts, ends)
        first = last
