"""Find documents whose sets of word shingles are nearly the same.

The Jaccard join is exact.  Its candidates come from partition signatures:
two similar sets differ in at most ``k`` shingles, so if the shingles are dealt
to more than ``k`` parts by their hash, one part at least is the same in both.

A passage that many texts quote gives such candidates too.  Sketches of the
whole sets tell most of them apart before candidates are put into clusters, so
that texts which are not similar do not join clusters into ever larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import forest, runs, sent_if_small, stored
from reviewlake.llm.textbytes import LOWER, PrefixHash, mix, steps, word_spans
from reviewlake.operators.graph import connected_components

#: Documents, and shingles of all its documents, that one block of a comparison holds on average.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 400_000
#: Counters in a sketch of a set at least; sets of more than a thousand shingles have one for every two to four.
SKETCH = 256
#: Sets that share a signature and are told apart by their sketches in one task; more are candidates of each other at once.
GROUP_SETS = 4096
#: Times that the shingles of a sparse set are dealt anew before it gets the signature of last resort.
DEALS = 8


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, sorted; a row with fewer words is one shingle."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    hashes = PrefixHash(data)(starts, ends)
    windows = hashes.copy()
    for i in range(1, words):
        windows[: len(windows) - i] = windows[: len(windows) - i] * np.uint64(0xD6E8FEB86659FD93) + hashes[i:]
    windows = mix(windows)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            sets.append(np.unique(windows[a : b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


class Parts:
    """How many parts the shingles of a set are dealt to, by size band.

    A band is a range of set sizes.  A pair meets in the band of its larger
    set; the smaller one may come from a band below, so a set takes part in
    its own band and in any that a similar larger set can be in.
    """

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [1]

    def bands(self, size: int) -> range:
        largest = size * 100 // self.percent
        while self.tops[-1] < largest:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 7 // 5))
        return range(int(np.searchsorted(self.tops, size)), int(np.searchsorted(self.tops, largest)) + 1)

    def differing(self, band: int) -> int:
        """The most shingles in which a similar pair of the band can differ."""
        return (100 - self.percent) * 2 * self.tops[band] // (100 + self.percent)


def signatures(shingles: np.ndarray, parts: Parts) -> np.ndarray:
    """Numbers of which two similar sets share one at least, for every band of the set.

    Of ``n`` parts, a similar pair agrees in ``n - k`` or more.  A set gives
    the number of each of its fullest parts: the ``k + 1`` with the most
    shingles, and any others with as many as the last of these.  The parts that
    it leaves out are too few to be all that the pair agrees in, and the pair's
    fullest common part is on both lists.  Parts with few shingles, which
    unlike texts often share, are left out this way.

    A set with ``k`` parts or fewer that hold anything could agree with another
    in empty parts alone; then both are dealt anew.
    """
    out = []
    for band in parts.bands(len(shingles)) if len(shingles) else ():
        k = parts.differing(band)
        n = k + 1 + k // 3
        for deal in range(DEALS):
            salt = np.uint64(band * DEALS + deal + 1)
            part = (mix(shingles + salt) % np.uint64(n)).astype(np.int64)
            sums, held = np.zeros(n, dtype=np.uint64), np.bincount(part, minlength=n)
            np.add.at(sums, part, shingles)
            least = np.partition(held, n - k - 1)[n - k - 1]
            full = np.flatnonzero(held >= max(least, 1))
            out.append(mix(mix(sums[full]) + mix(full.astype(np.uint64) + (salt << np.uint64(40)))))
            if least > 0:
                break
        else:
            out.append(mix(np.array([band], dtype=np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A number that stands for the whole set; 0 for an empty one."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall to each of a number of counters, a power of two, up to 255."""
    counters = max(SKETCH, 1 << (len(shingles) // 4).bit_length())
    counts = np.bincount((mix(shingles) % np.uint64(counters)).astype(np.int64), minlength=counters)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def possible(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set another one that it may be similar to, or itself, such that all that may be similar hang together.

    Two sets differ in at least as many shingles as their sketches do in sum.
    A set that was reached is not compared with others that were, so a group of
    near copies takes few comparisons.
    """
    reached_from, left, queue = np.arange(len(sizes)), np.arange(len(sizes)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        differing = np.abs(sketches[left] - sketches[at]).sum(axis=1, dtype=np.int64)
        close = (100 + percent) * differing <= (100 - percent) * (sizes[left] + sizes[at])
        reached_from[left[close]] = at
        queue.extend(left[close])
        left = left[~close]
    return reached_from


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are similar, from products of the matrix of sets and shared shingles."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        table = np.zeros((len(sets), int(column[b - 1]) - low + 1), dtype=np.float32)
        table[row[a:b], column[a:b] - low] = 1
        both += table @ table.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def join_by_shingles(documents: DataFrame, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns the id, ``n_shingles``, ``n_links`` (other documents linked
    directly) and ``component_id`` (the smallest id reachable by links).  A text
    with fewer than ``words`` words is one shingle; a null text or one without
    words has none and links with nothing.

    Equal sets are one member with a number of copies, so a text that a third
    of all documents repeat is compared once.  The others form clusters if they
    share a signature and their sketches allow them to be similar.  A large cluster is dealt to blocks, and each pair
    of blocks is compared in a task of its own, which returns links along a
    tree and counts, never pairs.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, seen = Parts(percent), set()
        for batch in batches:
            for row, bounds, data in steps(batch.column(1)):
                sizes, members, marks, sketches = [], [], [], []
                for shingles in shingle_sets(data, bounds, words):
                    member = set_id(shingles)
                    marks.append(np.zeros(0, np.uint64) if member in seen else signatures(shingles, parts))
                    sketches.append(None if member in seen else sketch(shingles))
                    seen.add(member)
                    sizes.append(len(shingles)), members.append(member)
                ends = np.cumsum([0, *map(len, marks)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(members, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(marks).view(np.int64))),
                     pa.array(sketches, pa.binary())], names=["id", "n_shingles", "member", "signatures", "sketch"])

    described = stored(texts.mapInArrow(
        describe, f"id {kind}, n_shingles long, member long, signatures array<long>, sketch binary"), "shingles")
    marks = described.select("member", F.explode("signatures").alias("signature"))
    # Similar sets share many signatures; those with the same least and greatest member make one group.
    sharing = Window.partitionBy("signature")
    groups = marks.select(F.min("member").over(sharing).alias("least"), F.max("member").over(sharing).alias("greatest"), "member")
    groups = stored(groups.where("least <> greatest").distinct(), "groups")
    sizes = groups.groupBy("least", "greatest").agg((F.count(F.lit(1)) > GROUP_SETS).alias("large"))
    groups = groups.join(sizes, ["least", "greatest"])
    sketches = described.where("sketch is not null").select("member", "n_shingles", "sketch").dropDuplicates(["member"])

    def tell_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 2):
            _, _, member, size, counters = group.columns
            counters = [np.frombuffer(c.as_buffer(), np.uint8) for c in counters]
            fewest = min(map(len, counters))  # longer sketches are added up to this length
            counters = np.stack([c.reshape(-1, fewest).sum(axis=0, dtype=np.int32) for c in counters])
            yield pa.RecordBatch.from_arrays(
                [member, member.take(pa.array(possible(size.to_numpy(), counters, percent)))], names=["src", "dst"])

    near = groups.where("not large").join(sketches, "member").select("least", "greatest", "member", "n_shingles", "sketch")
    near = near.repartition("least", "greatest").sortWithinPartitions("least", "greatest").mapInArrow(tell_apart, "src long, dst long")
    whole = groups.where("large").select(F.col("member").alias("src"), F.col("least").alias("dst"))
    candidates = stored(near.unionByName(whole).where("src <> dst").distinct(), "candidates")
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("id"))
    clusters = connected_components(ends, candidates).select(F.col("id").alias("member"), F.col("label").alias("cluster"))
    members = described.where("n_shingles > 0 and id is not null").groupBy("member").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"))
    members = stored(members.join(clusters, "member", "left").where("copies > 1 or cluster is not null"), "members")
    blocks = members.where("cluster is not null").groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = members.join(blocks, "cluster").select(
        "first_id", F.col("member").alias("wanted"), "copies", "cluster", "blocks", F.expr("pmod(xxhash64(member), blocks)").alias("block"))

    def take_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in steps(batch.column(0)):
                sets = shingle_sets(data, bounds, words)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(sets)) for c in batch.columns[1:]), pa.array([set_id(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=[*batch.schema.names[1:], "member", "shingles"])

    held = texts.join(sent_if_small(stored(wanted, "wanted")), F.col("id") == F.col("first_id")).select(
        "text", "id", "wanted", "copies", "cluster", "blocks", "block")
    held = held.mapInArrow(take_sets, f"id {kind}, wanted long, copies long, cluster long, blocks long, block long, member long, shingles binary")
    paired = held.where("member = wanted").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 3):
            _, low, high, block, ids, copies, sets = (group.column(i) for i in range(7))
            similar = linked([np.frombuffer(s.as_buffer(), np.uint64) for s in sets], percent)
            np.fill_diagonal(similar, False)
            if low[0] != high[0]:
                block = block.to_numpy()
                similar &= block[:, None] != block[None, :]
            if not similar.any():
                continue
            links, root = similar @ copies.to_numpy(), forest(similar)
            some = pa.array(np.flatnonzero(links))
            yield pa.RecordBatch.from_arrays(
                [ids.take(some), ids.take(pa.array(root[some.to_numpy()])), pa.array(links[some.to_numpy()])], names=["src", "dst", "links"])

    keys = ["cluster", "low", "high"]
    paired = paired.repartition(*keys).sortWithinPartitions(*keys)
    links = stored(paired.mapInArrow(compare, f"src {kind}, dst {kind}, links long"), "links")
    components = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    counts = links.groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = members.join(components.withColumnRenamed("id", "first_id"), "first_id", "left").join(counts, "first_id", "left")
    classes = classes.select("member", F.coalesce("label", "first_id").alias("component"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return described.join(sent_if_small(stored(classes, "classes")), "member", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def documents_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    return join_by_shingles(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
