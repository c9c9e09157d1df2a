"""Friend-graph queries built from the packed friend lists of users.

The graph is unpacked with ``explode`` into an edge table; every algorithm
is an iterative Spark job in ``reviewlake.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions.columns import strip_ws
from reviewlake.operators import graph as G
from reviewlake.sources.files import table


def unpack_friend_edges(users: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) pairs from the packed friend lists.

    Tokens are stripped; empty tokens, ``None`` and the user's own id are
    dropped.  A user's list is the union over all its rows.
    """
    u = users.where(F.col("user_id").isNotNull())
    tokens = F.transform(F.split("friends", ","), lambda t: strip_ws(t))
    pairs = u.select("user_id", F.explode(tokens).alias("friend_id"))
    pairs = pairs.where((F.col("friend_id") != "") & (F.col("friend_id") != "None")
                        & (F.col("friend_id") != F.col("user_id")))
    return pairs.distinct()


def friend_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices with ``id``, directed edges with ``src``/``dst``)."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    users = table(spark, tables_dir, "users")
    edges = unpack_friend_edges(users)
    ids = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    vertices = ids.unionByName(edges.select(F.col("friend_id").alias("id"))).distinct()
    return vertices, edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and listed friend, flagging friends who are known users."""
    session.prepare(spark)
    users = table(spark, tables_dir, "users")
    edges = unpack_friend_edges(users)
    known = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("friend_id")).distinct()
    known = known.withColumn("friend_known", F.lit(True))
    out = edges.join(known, "friend_id", "left")
    return out.select("user_id", "friend_id", F.coalesce("friend_known", F.lit(False)).alias("friend_known"))


def reciprocal_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unordered friend pair, and whether both sides list it."""
    session.prepare(spark)
    edges = unpack_friend_edges(table(spark, tables_dir, "users"))
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    forward = (F.col("user_id") < F.col("friend_id"))
    g = edges.groupBy(a.alias("user_a"), b.alias("user_b")).agg(
        F.max(forward.cast("int")).alias("fw"), F.min(forward.cast("int")).alias("bw")
    )
    return g.select("user_a", "user_b", (F.col("fw") != F.col("bw")).alias("mutual"))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the friend graph, named by their smallest id."""
    vertices, edges = friend_graph(spark, tables_dir)
    labels = G.connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("component"), "component_size"
    )


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every user in the directed friend graph."""
    vertices, edges = friend_graph(spark, tables_dir)
    return G.pagerank(vertices, edges).select(F.col("id").alias("user_id"), "rank")


def most_connected(edges: DataFrame) -> str | None:
    """Id with the most outgoing edges, ties to the smallest id."""
    row = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("src").asc()
    ).select("src").first()
    return None if row is None else row[0]


def friend_hops(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Degrees of separation from one user (default: the most connected)."""
    vertices, edges = friend_graph(spark, tables_dir)
    if source is None:
        source = most_connected(edges)
    if source is None:
        return spark.createDataFrame([], "user_id string, hops int")
    return G.bfs_hops(edges, source).select(F.col("id").alias("user_id"), F.col("hops").cast("int"))


def friend_communities(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """Communities of the friend graph by synchronous label propagation."""
    vertices, edges = friend_graph(spark, tables_dir)
    return G.label_propagation(vertices, edges, rounds).select(F.col("id").alias("user_id"), "label")


# ------------------------------------------------------- reference SQL

FRIEND_EDGES_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, regexp_replace(unnest(string_split(friends, ',')), '^\\s+|\\s+$', '', 'g') AS f
        FROM users WHERE user_id IS NOT NULL)
  WHERE f <> '' AND f <> 'None' AND f <> user_id
)
SELECT user_id, friend_id, friend_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS friend_known
FROM e
"""

RECIPROCAL_FRIENDSHIPS_SQL = f"""
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, count(*) = 2 AS mutual
FROM ({FRIEND_EDGES_SQL}) GROUP BY 1, 2
"""

_UNDIRECTED_SQL = f"""
SELECT user_id AS src, friend_id AS dst FROM ({FRIEND_EDGES_SQL})
UNION SELECT friend_id, user_id FROM ({FRIEND_EDGES_SQL})
"""

_VERTICES_SQL = f"""
SELECT user_id AS id FROM users WHERE user_id IS NOT NULL
UNION SELECT friend_id FROM ({FRIEND_EDGES_SQL})
"""

FRIEND_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_UNDIRECTED_SQL}),
reach(root, id) AS (
  SELECT id, id FROM ({_VERTICES_SQL})
  UNION
  SELECT r.root, e.dst FROM reach r JOIN e ON e.src = r.id
),
comp AS (SELECT id, min(root) AS component FROM reach GROUP BY id)
SELECT id AS user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

FRIEND_HOPS_SQL = f"""
WITH RECURSIVE e AS ({_UNDIRECTED_SQL}),
src AS (SELECT user_id FROM ({FRIEND_EDGES_SQL}) GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1),
walk(id, hops) USING KEY (id) AS (
  SELECT user_id, 0 FROM src
  UNION
  SELECT e.dst, min(w.hops) + 1 FROM walk w JOIN e ON e.src = w.id
  LEFT JOIN recurring.walk seen ON seen.id = e.dst
  WHERE seen.id IS NULL
  GROUP BY e.dst
)
SELECT id AS user_id, CAST(hops AS INTEGER) AS hops FROM walk
"""
