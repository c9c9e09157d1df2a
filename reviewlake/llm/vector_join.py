"""Link vectors whose cosine is at least a threshold: an exact range join in metric space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import sent_if_small, stored
from reviewlake.operators.graph import connected_components

#: Vectors for each pivot, vectors of a cell that one task holds while the others stream by, and vectors compared at a time.
CELL_VECTORS, HELD_VECTORS, TILE = 8192, 8192, 256


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def unit_vectors(vectors: pa.ListArray) -> pa.Array:
    """Vectors scaled to length 1, as bytes; null for those without a direction."""
    units = np.full(len(vectors), None, dtype=object)
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        x = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        top = np.abs(x).max(axis=1)
        usable = np.isfinite(top) & (top > 0)
        x = x[usable] / top[usable, None]
        units[rows[usable]] = [unit.tobytes() for unit in x / np.sqrt(np.vecdot(x, x))[:, None] + 0.0]
    return pa.array(units, pa.binary())


def goes_to(a, b):
    """Whether the vectors of cell ``a`` go to cell ``b`` to be compared (numbers, arrays or columns).

    Of two cells one goes to the other, so that no pair is compared twice, and
    each goes to half of the others.  A cell also goes to itself.
    """
    return (a < b) == ((a + b) % 2 == 1)


def cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of (row, pivot) where the row goes to the pivot's cell, and each row's own pivot.

    A vector belongs to its nearest pivot's cell.  By the triangle inequality
    it can be within ``radius`` of a vector of another cell only if it is at
    most that far beyond the plane halfway between the two pivots.  This holds
    for both vectors of a pair, so it is enough that one goes to the other.
    """
    near = vectors @ pivots.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots[own] @ pivots.T, 0))
    reach = near.max(axis=1)[:, None] - near <= radius * apart + 1e-9
    row, cell = np.nonzero(reach & goes_to(own[:, None], np.arange(len(pivots))))
    return row, cell, own


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each pair in an array of roots."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


class Cell:
    """Counts the links of the vectors that it holds, with each other and with vectors that pass by."""

    def __init__(self, least: float):
        self.least, self.held, self.edges = least, [], []
        self.vectors = None

    def hold(self, ids: pa.Array, copies: np.ndarray, vectors: np.ndarray) -> None:
        self.held.append((ids, copies, vectors))

    def near(self, vectors: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (held row from ``start`` on, row of ``vectors``) that link.

        Single precision, with room for its rounding, rules out most vectors;
        the others are compared in double precision.
        """
        room = (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        maybe = self.rough[start:] @ vectors.astype(np.float32).T >= self.least - room
        some, others = np.flatnonzero(maybe.any(axis=1)) + start, np.flatnonzero(maybe.any(axis=0))
        row, other = np.nonzero(self.vectors[some] @ vectors[others].T >= self.least)
        return some[row], others[other]

    def settle(self) -> None:
        """Compare the held vectors with each other."""
        ids, copies, vectors = zip(*self.held)
        self.held = [(pa.concat_arrays(ids), np.concatenate(copies), np.concatenate(vectors))]
        self.ids, self.copies, self.vectors = self.held[0]
        self.rough, n = self.vectors.astype(np.float32), len(self.vectors)
        self.links, self.root = np.zeros(n, dtype=np.int64), np.arange(n)
        for a in range(0, n, TILE):
            row, other = self.near(self.vectors[a : a + TILE], a)
            once = row > other + a
            row, other = row[once], other[once] + a
            np.add.at(self.links, row, self.copies[other])
            np.add.at(self.links, other, self.copies[row])
            merge(self.root, row, other)

    def pass_by(self, ids: pa.Array, copies: np.ndarray, vectors: np.ndarray) -> None:
        if self.vectors is None:
            self.settle()
        for a in range(0, len(vectors), TILE):
            row, other = self.near(vectors[a : a + TILE])
            if len(row):
                np.add.at(self.links, row, copies[other + a])
                pairs, at = np.unique((other + a) * len(self.root) + self.root[row], return_inverse=True)
                links = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(links, at, self.copies[row])
                passing, root = np.divmod(pairs, len(self.root))
                self.edges.append((ids.take(pa.array(passing)), self.ids.take(pa.array(root)), links))

    def result(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        if self.vectors is None:
            self.settle()
        some = np.flatnonzero(self.links)
        own = (self.ids.take(pa.array(some)), self.ids.take(pa.array(self.root[some])), self.links[some])
        for src, dst, links in (*self.edges, own):
            yield pa.RecordBatch.from_arrays([src, dst, pa.array(links)], names=["src", "dst", "links"])


def join_by_cosine(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more, in double precision.

    Returns the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    the vector has that id).  A vector that is null, empty, zero or holds a
    null or non-finite number links with nothing, and vectors of different
    lengths never link.  Equal vectors are compared once.

    Pivots drawn from the vectors split the space into cells that join
    independently.  A cell with many vectors is shared by several tasks.  A
    task returns counts and links along a tree, never all pairs.  Every two
    vectors are compared once at most.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(a, TILE) for batch in batches for a in range(0, len(batch), TILE)):
            yield pa.RecordBatch.from_arrays([part.column(0), unit_vectors(part.column(1))], names=["id", "unit"])

    units = stored(rows.mapInArrow(normalise, f"id {kind}, unit binary"), "units")
    members = units.where("unit is not null and id is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    members = stored(members, "members")
    total = members.count()
    # One pivot for so many vectors: a small sample, by a repeatable draw.
    drawn = members.where(F.pmod(F.xxhash64("unit"), F.lit(CELL_VECTORS)) == 0) if total > CELL_VECTORS else members.limit(1)
    pivots: dict[int, list[bytes]] = {}
    for row in sorted(drawn.select("unit").collect()):
        pivots.setdefault(len(row.unit), []).append(bytes(row.unit))
    shared = vectors.sparkSession.sparkContext.broadcast({k: np.array([np.frombuffer(p) for p in v]) for k, v in pivots.items()})
    radius = float(np.sqrt(2 - 2 * least))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u.as_buffer()) for u in batch.column(0)])
            for size in np.unique(sizes):
                for some in np.array_split(np.flatnonzero(sizes == size), len(batch) // TILE + 1):
                    part = batch.take(pa.array(some))
                    points = shared.value.get(int(size))
                    if points is None:  # a rare length has one cell
                        row, cell, own = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                    else:
                        row, cell, own = cells(matrix(part.column(0)), points, radius)
                    out = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell + (int(size) << 32)), pa.array(cell == own[row]), *out.columns], names=["cell", "home", "unit", "id", "copies"])

    placed = members.mapInArrow(assign, f"cell long, home boolean, unit binary, id {kind}, copies long")
    at_home = members.mapInArrow(lambda batches: (b.select(["cell", "home"]) for b in assign(batches)), "cell long, home boolean")
    homes = at_home.where("home").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / HELD_VECTORS).alias("parts"))
    placed = placed.join(F.broadcast(homes), "cell")  # a row for each pivot at most
    part = F.when(F.col("home"), F.expr("pmod(xxhash64(id), parts)")).otherwise(F.lit(-1))
    met = placed.withColumn("own", part).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    met = met.where(~F.col("home") | goes_to(F.col("own"), F.col("part"))).select(
        "cell", "part", (F.col("own") != F.col("part")).cast("long").alias("passing"), "id", "copies", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, last = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([c.to_numpy() for c in batch.columns[:3]], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if last != tuple(keys[a, :2]):
                    if cell:
                        yield from cell.result()
                    cell, last = Cell(least), tuple(keys[a, :2])
                ids, copies, unit = batch.slice(a, b - a).columns[3:]
                if not keys[a, 2]:
                    cell.hold(ids, copies.to_numpy(), matrix(unit))
                elif cell.held:
                    cell.pass_by(ids, copies.to_numpy(), matrix(unit))
        if cell:
            yield from cell.result()

    # Held in order of their ids, linked vectors point to the smallest, which leaves little to join later.
    met = met.repartition("cell", "part").sortWithinPartitions("cell", "part", "passing", "id")
    links = stored(met.mapInArrow(compare, f"src {kind}, dst {kind}, links long"), "links")
    components = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    counts = links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    classes = members.join(components, "id", "left").join(counts, "id", "left").where("copies > 1 or label is not null").select(
        "unit", F.coalesce("label", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "id")
    return units.join(classes, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embeddings_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings, and the one to keep of each group."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    return join_by_cosine(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
