"""Similarity queries: near-duplicate reviews, alike businesses, competitors.

None of them compares every pair.  Near-duplicate texts meet through
banded MinHash signatures, businesses through the category labels their
label *sets* share, and competitors through nearby map cells; only the
candidate pairs that meet are scored exactly.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions.columns import split_labels
from reviewlake.plans import analytics as A
from reviewlake.plans.entities import cleaned

# Mean Earth radius, km, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


# ------------------------------------------------------ near-duplicate texts


def words(text: Column) -> Column:
    """Lower-cased pieces of a text between runs of Unicode white space."""
    trimmed = F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", "")
    return F.split(trimmed, r"(?U)\s+")


def text_signatures(docs: DataFrame, bands: int, rows: int, width: int = 3) -> DataFrame:
    """Each text's word sequence (hashed, ``same``) and its ``bands`` MinHash signatures of ``rows`` values.

    Shingles are runs of ``width`` consecutive words; texts with fewer words
    are left out.  Signatures are made text by text, so that no word or
    shingle is ever shuffled or sorted.
    """
    draw = np.random.default_rng(7)
    odd = lambda *shape: draw.integers(0, 2**63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    place, flip, spread, mix = odd(width), odd(bands * rows), odd(bands * rows), odd(bands, rows)

    def signatures(hashed: np.ndarray) -> np.ndarray:
        h = hashed.astype(np.int64).view(np.uint64)
        runs = sum(h[i:len(h) - width + 1 + i] * place[i] for i in range(width))
        runs ^= runs >> np.uint64(32)
        least = np.full(bands * rows, 2**64 - 1, dtype=np.uint64)
        for start in range(0, len(runs), 4096):  # a very long text takes no more memory
            least = np.minimum(least, ((runs[start:start + 4096, None] ^ flip) * spread).min(axis=0))
        return (least.reshape(bands, rows) * mix).sum(axis=1, dtype=np.uint64).view(np.int64)

    @F.pandas_udf("array<bigint>")
    def band_signatures(texts: pd.Series) -> pd.Series:
        return texts.map(signatures)

    split = docs.select("id", words(F.col("text")).alias("w")).where(F.array_size("w") >= width)
    return split.select("id", F.unhex(F.md5(F.array_join("w", " "))).alias("same"),
                        band_signatures(F.transform("w", lambda w: F.xxhash64(w))).alias("buckets"))


def shingle_sets(docs: DataFrame, width: int = 3) -> DataFrame:
    """``id`` and the distinct runs of ``width`` consecutive words of each text with that many words."""
    w = F.col("w")
    runs = F.transform(F.sequence(F.lit(1), F.array_size(w) - width + 1), lambda i: F.array_join(F.slice(w, i, width), " "))
    split = docs.select("id", words(F.col("text")).alias("w")).where(F.array_size("w") >= width)
    return split.select("id", F.array_distinct(runs).alias("set"))


def with_copies(pairs: DataFrame, copies: DataFrame, chunk: int = 1024) -> DataFrame:
    """Pairs of texts (``a``, ``b``, ``similarity``) as pairs of all documents that carry them.

    A text goes by the id of one of its documents.  ``copies`` has ``id`` and
    ``text_id`` of the documents whose text is not theirs alone; these also
    pair with each other.  Copies meet in chunks, which are dealt over all
    tasks before single pairs are formed, so that many copies of a text
    neither fill one task nor have their pairs shuffled.
    """
    sizes = copies.groupBy("text_id").agg(F.count(F.lit(1)).alias("n"))
    chunks = copies.join(sizes, "text_id").groupBy(
        "text_id", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / chunk)).alias("chunk")).agg(F.collect_list("id").alias("ids"))
    own = sizes.select(F.col("text_id").alias("a"), F.col("text_id").alias("b"), F.lit(1.0).alias("similarity"))
    met = pairs.select("a", "b", "similarity").unionByName(own)
    for end in ("a", "b"):
        met = met.join(chunks.select(F.col("text_id").alias(end), F.col("ids").alias(f"{end}_ids")), end, "left")
        met = met.withColumn(f"{end}_ids", F.coalesce(f"{end}_ids", F.array(end)))
    met = met.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    each = met.select("a", "b", "similarity", F.explode("a_ids").alias("x"), "b_ids").select(
        "a", "b", "similarity", "x", F.explode("b_ids").alias("y"))
    return each.where("a <> b or x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")


def near_duplicate_pairs(docs: DataFrame, bands: int = 12, rows: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of documents (``id``, ``text``) whose shingle sets are nearly the same.

    Each distinct text gets ``bands`` signatures of ``rows`` MinHash values;
    two texts become candidates when any band matches (a pair with Jaccard
    0.9 collides with probability above 0.9999, one with 0.3 with about 3%).
    Only candidates have their shingle sets made, to score the exact Jaccard
    index.
    """
    signed = text_signatures(docs, bands, rows).checkpoint()
    texts = signed.groupBy("same").agg(
        F.min("id").alias("text_id"), F.any_value("buckets").alias("buckets"), F.count(F.lit(1)).alias("n"))
    copies = signed.select("id", "same").join(texts.where("n > 1").select("text_id", "same"), "same").select("id", "text_id")
    banded = texts.select(F.col("text_id").alias("id"), F.posexplode("buckets").alias("band", "bucket"))
    a = banded.select(F.col("id").alias("a"), "band", "bucket")
    b = banded.select(F.col("id").alias("b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct().checkpoint()
    ids = cand.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = shingle_sets(docs.join(ids, "id", "left_semi"))
    sa = sets.select(F.col("id").alias("a"), F.col("set").alias("sa"))
    sb = sets.select(F.col("id").alias("b"), F.col("set").alias("sb"))
    scored = cand.join(sa, "a").join(sb, "b").select(
        "a", "b",
        (F.array_size(F.array_intersect("sa", "sb")) / F.array_size(F.array_union("sa", "sb"))).alias("similarity"),
    )
    return with_copies(scored.where(F.col("similarity") >= min_similarity), copies)


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different reviews whose texts are nearly the same."""
    session.ensure_checkpoint_dir(spark)
    r = cleaned(spark, tables_dir, "review").where(F.col("text").isNotNull())
    pairs = near_duplicate_pairs(r.select(F.col("review_id").alias("id"), "text"))
    return pairs.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"), "similarity")


# ------------------------------------------------------- alike businesses


def alike_sets(heads: DataFrame, k: int, whole: int = 64, longest: int = 8) -> DataFrame:
    """For each label set, items of other sets, among them the k most alike.

    ``heads`` has the first k items (``id``) of each ``set``, numbered by
    ``rn``.  Returns ``set``, ``sim`` and ``other``; an item may come twice.

    Sets meet in groups that share a label.  Of sets that share no more than
    that, the smallest are the most alike, so a group's sets only meet its
    first items by size of set and id: k, and k more as some may be a set's
    own.  Sets that share more labels also meet in groups that share two,
    three and so on.  A group of up to ``whole`` items meets in full and is not
    split further.  So a common label costs a few rows for each set, not all
    pairs.  Sets of more than ``longest`` labels would be in too many groups;
    they meet every set that shares a label.
    """
    whole = max(whole, 2 * k)
    shared = F.array_intersect("set", "other_set")

    def meet(sets: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("shared", F.col("set").alias("other_set"), F.col("id").alias("other"))
        return sets.where("rn = 1").select("shared", "set").join(others, "shared").where(F.col("set") != F.col("other_set"))

    single = heads.select("*", F.array_size("set").alias("size"), F.posexplode("set").alias("at", "label"))
    single = single.withColumn("shared", F.array("label")).drop("label").checkpoint()
    level, long = single.where(F.col("size") <= longest), single.where(F.col("size") > longest)
    # Once for each pair, by the first label that it shares.
    found = [met.where(shared[0] == F.col("shared")[0]) for met in (meet(long, single), meet(level, long))]
    while not level.isEmpty():
        place = F.row_number().over(Window.partitionBy("shared").orderBy("size", "id"))
        first = level.withColumn("place", place).where(F.col("place") <= whole + 1)
        first = first.withColumn("large", F.count(F.lit(1)).over(Window.partitionBy("shared")) > whole)
        first = first.where(~F.col("large") | (F.col("place") <= 2 * k)).select("shared", "place", "large", "set", "id").checkpoint()
        found.append(meet(level, first))
        large = level.join(first.where("large and place = 1").select("shared"), "shared")
        level = large.select("*", F.posexplode("set").alias("next", "label")).where("next > at").select(
            "set", "id", "rn", "size", F.col("next").alias("at"), F.array_append("shared", F.col("label")).alias("shared")).checkpoint()
    both = F.array_size(shared)
    sim = both / (F.array_size("set") + F.array_size("other_set") - both)
    return reduce(DataFrame.unionByName, [met.select("set", sim.alias("sim"), "other") for met in found])


def similar_by_labels(items: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the k others with the highest Jaccard index of labels.

    ``items`` has ``id`` (each once) and ``labels`` (distinct, non-empty).
    Items with the same label set are alike in full, so work is done per
    distinct set: each set keeps only its k + 1 best candidates (an item may
    be one of them), taken from each other set's k smallest ids.  Output per
    item is bounded by k.
    """
    items = items.select("id", F.array_sort("labels").alias("set")).checkpoint()
    ranked = items.withColumn("rn", F.row_number().over(Window.partitionBy("set").orderBy("id")))
    heads = ranked.where(F.col("rn") <= k + 1).select("set", "id", "rn").checkpoint()
    same = heads.select("set", F.lit(1.0).alias("sim"), F.col("id").alias("other"))
    cands = alike_sets(heads.where(F.col("rn") <= k), k).unionByName(same)
    # Equal ranks are the same item, found in several groups.
    best = cands.withColumn(
        "r", F.dense_rank().over(Window.partitionBy("set").orderBy(F.col("sim").desc(), F.col("other").asc()))
    ).where(F.col("r") <= k + 1).distinct()
    joined = items.join(best, "set").where(F.col("other") != F.col("id"))
    w = Window.partitionBy("id").orderBy(F.col("sim").desc(), F.col("other").asc())
    out = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return out.select("id", F.col("rank").cast("int").alias("rank"), "other", F.col("sim").alias("similarity"))


def similar_businesses_by_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each business, the k businesses with the most alike category sets."""
    session.ensure_checkpoint_dir(spark)
    b = cleaned(spark, tables_dir, "business").select(
        F.col("business_id").alias("id"), split_labels("categories").alias("labels")
    ).where(F.array_size("labels") > 0)
    out = similar_by_labels(b, k)
    return out.select(F.col("id").alias("business_id"), "rank", F.col("other").alias("other_id"), "similarity")


# ------------------------------------------------------- nearby competitors


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def nearby_pairs(points: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (a, b, km) of points sharing a label within ``radius_km``.

    ``points`` has ``id``, ``lat``, ``lon`` and ``labels``.  Points are put
    in square cells at least ``radius_km`` tall; each point probes its own
    and neighbouring cells (more longitude cells towards the poles), per
    label, so only points that are close and share a label meet.
    """
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180.0
    cell = radius_km / km_per_degree * 1.0001
    lat_c = F.floor(F.col("lat") / cell).cast("bigint")
    columns = int(360.0 / cell)  # whole cells around the globe, so the first and the last touch
    lon_c = F.pmod(F.floor((F.col("lon") + 180.0) * columns / 360.0), F.lit(columns)).cast("bigint")
    base = points.select("id", "lat", "lon", F.explode("labels").alias("label"),
                         lat_c.alias("cy"), lon_c.alias("cx"))
    reach = F.least(F.lit(90.0), F.abs(F.col("lat")) + F.lit(2 * cell))
    cos_min = F.cos(F.radians(reach))
    max_cells = columns // 2 + 1
    n_lon = F.when(cos_min <= F.lit(1e-9), F.lit(max_cells)).otherwise(
        F.least(F.lit(max_cells), F.ceil(F.lit(1.0001) / cos_min).cast("bigint"))
    )
    probe = base.select(
        F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"), "label",
        F.explode(F.sequence(F.col("cy") - 1, F.col("cy") + 1)).alias("cy"),
        F.col("cx"), n_lon.alias("n"),
    ).select("*", F.explode(F.array_distinct(F.transform(
        F.sequence(F.col("cx") - F.col("n"), F.col("cx") + F.col("n")), lambda x: F.pmod(x, F.lit(columns))))).alias("px")).drop("cx", "n")
    build = base.select(F.col("id").alias("b"), F.col("lat").alias("blat"), F.col("lon").alias("blon"),
                        "label", "cy", F.col("cx").alias("px"))
    pairs = probe.join(build, ["label", "cy", "px"]).where(F.col("a") != F.col("b"))
    pairs = pairs.select("a", "b", haversine_km(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")).alias("km"))
    return pairs.where(F.col("km") <= radius_km).groupBy("a", "b").agg(F.min("km").alias("km"))


def nearby_competitors(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """For each open business: competitors within the radius and the nearest."""
    b = cleaned(spark, tables_dir, "business").where(
        F.col("is_open") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        F.col("business_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        split_labels("categories").alias("labels"),
    )
    pairs = nearby_pairs(b.where(F.array_size("labels") > 0), radius_km)
    per = pairs.groupBy("a").agg(
        F.count(F.lit(1)).alias("competitors"), F.min(F.struct("km", "b")).alias("nearest")
    )
    out = b.select(F.col("id").alias("a")).join(per, "a", "left")
    return out.select(
        F.col("a").alias("business_id"),
        F.coalesce("competitors", F.lit(0)).cast("bigint").alias("competitors"),
        F.col("nearest.b").alias("nearest_id"),
        F.col("nearest.km").alias("nearest_km"),
    )


# ------------------------------------------------------- reference SQL
# Brute-force statements of the same answers, for checking on small tables.

NEARBY_COMPETITORS_SQL = f"""
WITH b AS (SELECT business_id, latitude, longitude, labels FROM ({A._NB}) JOIN ({A._B}) USING (business_id)
           WHERE is_open AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT a.business_id AS a, c.business_id AS c,
         {2 * EARTH_RADIUS_KM} * asin(least(1.0, sqrt(
           pow(sin((radians(c.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(c.latitude))
             * pow(sin((radians(c.longitude) - radians(a.longitude)) / 2), 2)))) AS km
  FROM b a JOIN b c ON a.business_id <> c.business_id AND len(list_intersect(a.labels, c.labels)) > 0
)
SELECT b.business_id, count(p.c) AS competitors,
       arg_min(p.c, struct_pack(k := p.km, i := p.c)) AS nearest_id, min(p.km) AS nearest_km
FROM b LEFT JOIN p ON p.a = b.business_id AND p.km <= 1.0
GROUP BY 1
"""

SIMILAR_BUSINESSES_BY_CATEGORY_SQL = f"""
WITH nb AS (SELECT * FROM ({A._NB}) WHERE len(labels) > 0),
p AS (
  SELECT a.business_id, c.business_id AS other_id, len(list_intersect(a.labels, c.labels)) AS i,
         len(a.labels) AS na, len(c.labels) AS nc
  FROM nb a JOIN nb c ON a.business_id <> c.business_id
  WHERE len(list_intersect(a.labels, c.labels)) > 0
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT business_id, other_id, i / (na + nc - i) AS similarity,
         row_number() OVER (PARTITION BY business_id ORDER BY i / (na + nc - i) DESC, other_id) AS rank
  FROM p
) WHERE rank <= 5
"""
