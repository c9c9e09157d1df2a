"""Hashed character n-grams of whole texts, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import LOWER, steps

#: Letters in lower case; bytes of non-ASCII characters as they are; all else is a blank.
LETTERS = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")) | (np.arange(256) >= 128), LOWER, ord(" ")).astype(np.uint8)


def ngrams(data: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the row and the hash of every n-gram of bytes; none crosses from row to row."""
    letters = LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    gram = letters
    for n in range(1, max(sizes) + 1):
        if n > 1:
            gram = gram[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in sizes and len(gram):
            inside = row[: len(gram)] == row[n - 1 :]
            hashed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)
            yield row[: len(gram)][inside], hashed[inside]
        if len(gram) <= 1:
            return


def presence(texts: pa.Array, sizes: tuple[int, ...], bits: int, rows: int = 64) -> Iterator[np.ndarray]:
    """Matrices of 0 and 1 that say which n-grams each text holds, for at most ``rows`` texts at a time."""
    for start in range(0, len(texts), rows):
        for _, bounds, data in steps(texts.slice(start, rows)):
            table = np.zeros((len(bounds) - 1, 1 << bits), dtype=np.uint8)
            for row, gram in ngrams(data, bounds, sizes, bits):
                table[row, gram] = 1
            yield table


def sampled(id_col: str, share: float | Column, seed: int) -> Column:
    """A repeatable draw of rows by their id."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) < F.lit(1 << 30) * share
