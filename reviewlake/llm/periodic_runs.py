"""Find stretches of words that repeat with a period, and leave one period of each.

A run is found from blocks.  Of every run, the part before its last period
holds an aligned block of 2**k words with 2**k no longer than the period (or
than eight words), and the block occurs again one period later.  So each block
looks for its next occurrences within two block lengths, by a range successor
query on a wavelet matrix over the suffix array.  Occurrences that overlap by
half form progressions, which are passed in one step.  Every distance found is
a candidate period, and its run is measured from common prefixes and suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import steps

#: Blocks have 2**3 words at least, which suits the shortest runs of MIN_WORDS.
LEAST_BLOCK, MIN_WORDS, MIN_PERIODS = 3, 24, 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Suffixes:
    """The suffix array of a sequence, and for each k the classes of its stretches of 2**k items.

    ``ranks[k][i]`` is where in the suffix array the suffixes begin that share
    their first 2**k items with suffix ``i``.
    """

    def __init__(self, items: np.ndarray):
        n, key, self.ranks = len(items), items, []
        while True:
            self.order = np.argsort(key)
            ordered = key[self.order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            rank = np.empty(n, dtype=np.int64)
            rank[self.order] = np.repeat(first, np.diff(first, append=n))
            step = 1 << len(self.ranks)
            self.ranks.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
            if len(first) == n:
                return
            key = rank * (n + 1)
            key[: n - step] += rank[step:] + 1

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` on equal those from ``b`` on, where ``a < b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.ranks))):
            rank, inside = self.ranks[k], b + length < len(self.order)
            last = len(self.order) - 1
            length += (inside & (rank[np.minimum(a + length, last)] == rank[np.minimum(b + length, last)])) << k
        return length

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before ``a`` equal those before ``b``, where ``a < b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.ranks))):
            rank, at = self.ranks[k], a - length - (1 << k)
            length += ((at >= 0) & (rank[np.maximum(at, 0)] == rank[np.maximum(b - length - (1 << k), 0)])) << k
        return length


class WaveletMatrix:
    """Order queries on any range of an array of numbers from 0 to its length."""

    def __init__(self, values: np.ndarray):
        self.size, self.zeros = len(values), []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            low = values & (1 << bit) == 0
            zeros = np.zeros(len(values) + 1, dtype=values.dtype)
            np.cumsum(low, out=zeros[1:])
            self.zeros.append((bit, zeros))
            values = np.concatenate([values[low], values[~low]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least number above ``value`` in each range, or the array's length if there is none."""
        a, b, above, smaller = low, high, value + 1, np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.zeros:
            a0, b0, one = zeros[a], zeros[b], (above >> bit) & 1 == 1
            smaller += np.where(one, b0 - a0, 0)
            a, b = np.where(one, a - a0 + zeros[-1], a0), np.where(one, b - b0 + zeros[-1], b0)
        found = smaller < high - low
        a, b, place, out = low[found], high[found], smaller[found], np.zeros(int(found.sum()), dtype=np.int64)
        for bit, zeros in self.zeros:
            a0, b0 = zeros[a], zeros[b]
            one = place >= b0 - a0
            place, out = np.where(one, place - (b0 - a0), place), out | one.astype(np.int64) << bit
            a, b = np.where(one, a - a0 + zeros[-1], a0), np.where(one, b - b0 + zeros[-1], b0)
        result = np.full(len(low), self.size, dtype=np.int64)
        result[found] = out
        return result


def candidates(text: Suffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks, and distances at which a run may repeat around them."""
    n, matrix = len(text.order), None
    for k in range(LEAST_BLOCK, len(text.ranks)):
        size, rank = 1 << k, text.ranks[k]
        count = np.bincount(rank, minlength=n)
        block = np.arange(0, n - size + 1, size)
        block = block[count[rank[block]] > 1]
        if matrix is None and len(block):
            matrix = WaveletMatrix(text.order.astype(rank.dtype))
        at = block
        while len(block):
            low = rank[block].astype(np.int64)
            following = matrix.successor(low, low + count[low], at)
            near = (following < n) & (following - block < 2 * size)
            block, at, following = block[near], at[near], following[near]
            yield block, following - block
            # Occurrences half a block apart or less lie in a stretch with that period.  If the block's
            # run has a longer period, that stretch comes again with the same end or the same start.
            gap = following - at
            dense = gap <= size // 2
            b, a, step = block[dense], at[dense], gap[dense]
            length = step + text.ahead(a, a + step)
            for distance in (a + length - b - step - text.ahead(b, b + step),
                             a - text.behind(a, a + step) - b + text.behind(b, b + step)):
                yield b[distance > 0], distance[distance > 0]
            at = following.copy()
            at[dense] = a + (length - size) // step * step


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period."""
    none = np.zeros(0, dtype=np.int64)
    if len(words) < MIN_WORDS:
        return none, none, none
    text = Suffixes(words)
    found = [(none, none, none)]
    for block, period in candidates(text):
        inside = block + period < len(words)
        block, period = block[inside], period[inside]
        start = block - text.behind(block, block + period)
        end = block + period + text.ahead(block, block + period)
        full = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append((start[full], end[full], period[full]))
    start, end, period = map(np.concatenate, zip(*found))
    # The smallest period comes first for each stretch; others are its multiples.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each text and keep its first period.

    A run is a longest stretch in which words one period apart are equal, of
    at least 24 words and three periods; the period is the smallest one.
    Returns one row per input row: the id, ``runs`` (start, length and period in
    words, by start, then period) and ``collapsed``, the words that stay,
    joined by single blanks.  A null or blank text has no runs and no words.

    Texts are handled about a megabyte at a time; a longer text takes memory
    in proportion to its words and the logarithm of its longest repeat.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in steps(batch.column(1)):
                words = [data[a:b].tobytes().split() for a, b in zip(bounds, bounds[1:])]
                first = np.cumsum([0, *map(len, words)])
                every = pa.array([w for text in words for w in text], pa.large_binary()).dictionary_encode().indices
                # No word of one text equals one of another, so that no run crosses texts.
                text_of = np.repeat(np.arange(len(words)), np.diff(first))
                start, length, period = find_runs(every.to_numpy() + text_of * (len(text_of) + 1))
                edges = np.zeros(first[-1] + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                stays = np.cumsum(edges)[:-1] == 0
                kept = [b" ".join(compress(text, stays[a : a + len(text)])) for text, a in zip(words, first)]
                cuts = np.searchsorted(start, first)
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first[text_of[start]]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(words)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(collapse, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def describe_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and digests of all runs and of the text that stays."""
    def fuller(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast(RUNS[len("array<") : -1]), fuller)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
