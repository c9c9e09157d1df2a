"""Iterative graph algorithms on edge DataFrames.

Vertices and edges stay distributed; every iteration is a join of the
current vertex state with the edges followed by an aggregation per vertex.
The driver only sees one number per iteration (how many vertices changed)
to decide when to stop.  Vertex state is checkpointed to the shared
checkpoint folder every few iterations, so lineage stays short and a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 3


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, each ordered pair once, no self-loops."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.  Each round first links every vertex's larger
    neighbours to the smallest vertex around it, then does the same for its
    smaller neighbours.  Both steps keep components intact and turn them into
    stars around their smallest id in about log(longest path) rounds, so a
    long chain needs few rounds.  The loop ends when the edges stay the same.
    """
    ends = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a <> b")
    stars = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
    roots = stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return vertices.select("id").distinct().join(roots, "id", "left").select(
        "id", F.coalesce("root", "id").alias("label")
    )


def rank_links(ids: DataFrame, edges: DataFrame, parts: int) -> DataFrame:
    """Edges ``s -> d`` between numbered vertices, cached in ``parts`` parts by ``s``.

    ``ids`` has each ``id`` once with its number ``v``.
    """
    s, d = (ids.select(F.col("id").alias(end), F.col("v").alias(end[0])) for end in ("src", "dst"))
    return edges.join(d, "dst").join(s, "src").select("s", "d").repartition(parts, "s").sortWithinPartitions("s").cache()


def rank_inflow(state: DataFrame, links: DataFrame) -> DataFrame:
    """``state`` with the rank that flows into each vertex over its links, as ``inflow``.

    State and links lie in the same parts by vertex number, so neither moves:
    only sums per part and receiving vertex are shuffled.
    """
    shares = state.where("deg > 0").select(F.col("v").alias("s"), (F.col("rank") / F.col("deg")).alias("share"))
    received = links.join(shares.hint("merge"), "s").groupBy(F.col("d").alias("v")).agg(F.sum("share").alias("inflow"))
    return state.join(received.hint("merge"), "v", "left")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` are directed ``src -> dst`` and unique.  Iterates until no
    rank changes by more than ``tol`` relative to its value; the remaining
    error is then below ``tol / (1 - damping)`` relative.  Vertices are
    numbered first, so that the iterations carry no ids.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = vertices.select("id").distinct().withColumn("v", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = max(ids.count(), 1)
    links = rank_links(ids, edges, parts)
    outdeg = links.groupBy(F.col("s").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    state = ids.select("v").repartition(parts, "v").join(outdeg.hint("merge"), "v", "left").select(
        "v", F.coalesce("deg", F.lit(0)).alias("deg"), F.lit(1.0 / n).alias("rank")
    ).checkpoint(eager=True)
    dangling = state.where("deg = 0").count() / n
    prev = None
    for i in itertools.count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        new = rank_inflow(state, links).select(
            "v", "deg",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = new.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else new.cache()
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        if prev is not None and prev.storageLevel.useMemory:
            prev.unpersist()
        prev = new
        state = new.select("v", "deg", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    ranks = ids.join(state, "v").select("id", "rank").checkpoint(eager=True)
    for kept in (links, prev):
        kept.unpersist()
    return ranks


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """Least number of edges from ``source`` to every reachable vertex.

    ``edges`` is undirected.  The frontier advances one hop per round and
    the loop stops when it is empty.
    """
    e = undirected(edges).checkpoint(eager=True)
    spark = edges.sparkSession
    visited = spark.createDataFrame([(source, 0)], "id string, hops int")
    frontier = visited
    for i in itertools.count(1):
        nxt = frontier.join(e, frontier.id == e.src).select(F.col("dst").alias("id")).distinct()
        nxt = nxt.join(visited, "id", "left_anti").select("id", F.lit(i).alias("hops"))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt)
        if i % CHECKPOINT_EVERY == 0:
            visited = visited.checkpoint(eager=True)
        frontier = nxt
    return visited


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous label propagation for a fixed number of rounds.

    Each round every vertex takes the label most frequent among its
    neighbours' previous labels, ties to the smallest label; vertices
    without neighbours keep theirs.  ``edges`` is undirected.
    """
    e = undirected(edges).checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    for i in range(1, rounds + 1):
        seen = e.join(labels, e.src == labels.id).select(F.col("dst").alias("id"), "label")
        counts = seen.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"))
        labels = labels.join(best, "id", "left").select(
            "id", F.coalesce(F.col("b.label"), F.col("label")).alias("label")
        )
        labels = labels.checkpoint(eager=True)
    return labels
