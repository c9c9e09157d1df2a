"""Remove long byte strings that occur earlier in the corpus, wherever they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import stored
from reviewlake.llm.textbytes import PrefixHash, steps, window_starts

#: Bytes of the anchor that every window is filed under.
ANCHOR = 32
#: Removed spans that are sent to every task; with more, the texts are shuffled instead.
BROADCAST_SPANS = 8_000_000


class Levels:
    """A family of suffix arrays that grows by batches.

    A suffix stands for its first bytes, as many as a match must have, and an
    array holds the suffixes in the order of their fingerprints.  A new batch is
    sorted, scanned against the existing arrays for matches, and what is new in
    it becomes an array of its own.  Arrays of about equal size are merged, so
    there are few of them, and a suffix is merged a logarithmic number of times.
    """

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Add suffixes in corpus order, and tell which ones have occurred before."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        known = np.zeros(len(ranked), dtype=bool)
        known[1:] = ranked[1:] == ranked[:-1]
        for level in self.levels:
            place = np.searchsorted(level, ranked)
            known |= level[np.minimum(place, len(level) - 1)] == ranked
        fresh = ranked[~known]
        if len(fresh):
            self.levels.append(fresh)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")
        found = np.empty(len(known), dtype=bool)
        found[order] = known
        return found


def anchored(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first start, last start, and the anchor's hash.

    A window's anchor is the string of ``ANCHOR`` bytes in it with the smallest
    hash.  It depends on the window's bytes alone, so equal windows have equal
    anchors, and neighbours mostly share one.
    """
    starts = window_starts(bounds, length)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    hashes = PrefixHash(data).every(ANCHOR)
    bits = np.uint64(len(data).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return starts[first], starts[last], hashes[anchor[first]]


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def drop_repeats(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a smaller id, or before in the same text.  Strings are
    judged on the input, may overlap, and never cross documents.  Returns the
    id, ``n_bytes``, ``starts`` and ``ends`` of the removed runs, and ``kept``
    (the other bytes, joined).  A null text is empty; null ids come last.  Rows
    that repeat an id count as one document each by their text, and equal rows as one.

    First the anchors that occur twice are found, which leaves out all text
    that occurs once.  The stretches around the others meet by anchor, in
    corpus order, where an index family says which windows were there before.
    A stretch that a task has already sent from an earlier place is known to be
    repeated, so a passage in every document is a few rows for each task.
    Windows are compared by 64-bit fingerprints within an anchor's partition.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("version", F.xxhash64("id", "text"))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = Levels(), Levels()
        for batch in batches:
            version = batch.column(0).to_numpy()
            for row, bounds, data in steps(batch.column(1)):
                first, _, anchor = anchored(data, bounds, length)
                of = version[row + np.searchsorted(bounds, first, "right") - 1]
                known = once.add(anchor)
                known[known] = twice.add(anchor[known])
                anchor = anchor.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.where(known, of, anchor)), pa.array(anchor), pa.array(of), pa.array(known)],
                                                 names=["route", "anchor", "version", "known"])

    anchors = texts.select("version", "text").mapInArrow(list_anchors, "route long, anchor long, version long, known boolean")
    met = F.count(F.lit(1)).over(Window.partitionBy("route"))
    repeated = anchors.withColumn("met", met).where("known or met > 1").groupBy(F.col("version").alias("of_version")).agg(
        F.collect_set("anchor").alias("anchors"))
    # Equal rows have one version and share its spans, so a second one must not meet the first.
    wanted = texts.join(repeated, F.col("version") == F.col("of_version")).select("id", "version", "text", "anchors").dropDuplicates(["version"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, tuple] = {}
        for batch in batches:
            versions, ids = batch.column(1).to_numpy(), batch.column(0).to_pylist()
            for row, bounds, data in steps(batch.column(2)):
                first, last, anchor = anchored(data, bounds, length)
                prints = PrefixHash(data)(first, last + length)
                of = np.searchsorted(bounds, first, "right") - 1
                chosen = [np.zeros(0, np.int64)]
                for i in np.unique(of):
                    a, b = np.searchsorted(of, (i, i + 1))
                    listed = batch.column(3)[int(row + i)].values.to_numpy().view(np.uint64)
                    chosen.append(a + np.flatnonzero(np.isin(anchor[a:b], listed)))
                chosen = np.concatenate(chosen)
                rows = row + of[chosen]
                start = first[chosen] - bounds[of[chosen]]
                stretches = []
                for r, s, a, b, mark in zip(rows.tolist(), start.tolist(), first[chosen].tolist(), (last[chosen] + length).tolist(), prints[chosen].tolist()):
                    place = (ids[r] is None, ids[r], int(versions[r]), s)
                    before = sent.get(mark)
                    if before is not None and before < place:
                        stretches.append(None)
                    else:
                        sent[mark] = place
                        stretches.append(data[a:b].tobytes())
                stretches = pa.array(stretches, pa.binary())
                route = np.where(np.array(stretches.is_null(), dtype=bool), versions[rows], anchor[chosen].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(route), batch.column(0).take(pa.array(rows)), pa.array(versions[rows]), pa.array(start),
                     pa.array(start + last[chosen] - first[chosen] + length), stretches], names=["route", "id", "version", "start", "end", "stretch"])

    stretches = wanted.mapInArrow(cut, f"route long, id {kind}, version long, start long, end long, stretch binary")
    in_order = stretches.repartition("route").sortWithinPartitions(F.asc_nulls_last("id"), "version", "start").select("version", "start", "end", "stretch")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Levels()
        for batch in batches:
            version, start, end = (batch.column(i).to_numpy() for i in range(3))
            whole = np.array(batch.column(3).is_null(), dtype=bool)
            found = [(version[whole], start[whole], end[whole])]
            for row, bounds, data in steps(batch.column(3)):
                windows = window_starts(bounds, length)
                again = windows[seen.add(PrefixHash(data).every(length)[windows])] if len(windows) else windows
                if len(again):
                    of = np.searchsorted(bounds, again, "right") - 1
                    new = np.flatnonzero(np.append(True, (np.diff(again) > 1) | (np.diff(of) > 0)))
                    stop = np.append(new[1:], len(again)) - 1
                    shift = start[row + of[new]] - bounds[of[new]]
                    found.append((version[row + of[new]], again[new] + shift, again[stop] + length + shift))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["version", "start", "end"])

    spans = in_order.mapInArrow(find, "version long, start long, end long")
    spans = spans.groupBy(F.col("version").alias("of_version")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [joined_spans(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in runs], pa.list_(pa.int64())) for i in (0, 1))],
                                             names=["of_version", "start", "end"])

    spans = spans.select("of_version", "spans.start", "spans.end").mapInArrow(unite, "of_version long, start array<long>, end array<long>")
    spans = stored(spans, "spans")
    small = (spans.agg(F.sum(F.size("start"))).first()[0] or 0) <= BROADCAST_SPANS
    parts = texts.join(F.broadcast(spans) if small else spans, F.col("version") == F.col("of_version"), "left").select("id", "text", "start", "end")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, starts, ends, kept = [], [], [], []
            for text, start, end in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)):
                data = text.as_py()
                a = b = np.zeros(0, np.int64)
                if start.is_valid:
                    a, b = start.values.to_numpy(), end.values.to_numpy()
                size.append(len(data)), starts.append(a), ends.append(b)
                kept.append(b"".join(data[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(data)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
                 pa.array(kept, pa.binary())], names=["id", "n_bytes", "starts", "ends", "kept"])

    return parts.mapInArrow(remove, f"id {kind}, n_bytes long, starts array<long>, ends array<long>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes stay only where they first occur."""
    session.prepare(spark)
    cleaned = drop_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
