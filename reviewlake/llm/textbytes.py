"""Whole texts as NumPy byte arrays, for the Arrow tasks of the text operators.

Texts are handled as UTF-8 bytes, several documents at a time.  White space is
``[\\x20\\x09-\\x0D]`` and only A-Z are lower-cased, so every result is the same
on any machine and for any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one step of a task works on; a longer text forms a step of its own.
STEP_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: An odd base for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def steps(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bounds, bytes) for runs of rows; a null text is empty.

    ``bounds`` has one more entry than the run has rows; row ``i`` of the run
    is ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_binary())])
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixHash:
    """Hashes of any stretches of one byte array, from one running sum."""

    _powers = np.zeros(0, dtype=np.uint64)
    _inverses = np.zeros(0, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            n = max(STEP_BYTES + 2, len(data) + 2)
            for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
                table = np.full(n, base, dtype=np.uint64)
                table[0] = 1
                setattr(PrefixHash, name, np.cumprod(table, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._inverses[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._powers[starts] ^ (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length, by where they start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self._powers[:n] ^ np.uint64(length))


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Where windows of ``length`` bytes start that lie within one row."""
    edges = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    np.add.at(edges, bounds[:-1], 1)
    np.add.at(edges, np.maximum(bounds[:-1], bounds[1:] - length + 1), -1)
    return np.flatnonzero(np.cumsum(edges) > 0)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one entry more than rows)."""
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds, "left")
