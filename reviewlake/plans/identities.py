"""Find records of one business under different ids, in our export and in a partner's directory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.operators.graph import connected_components
from reviewlake.plans import entities as E
from reviewlake.sources.files import read_dataset, table

EARTH_KM = 6371.0088
#: Width of a cell in units of the greatest distance: wide cells mean that few places lie near a border.
CELL_WIDTH = 4


def name_grams(name: str | Column) -> Column:
    """Distinct runs of three letters or digits in a name, whatever its case, spacing and punctuation."""
    plain = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
    starts = F.when(F.char_length(plain) >= 3, F.sequence(F.lit(1), F.char_length(plain) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(3)))))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    square = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def match_places(places: DataFrame, max_km: float, min_similarity: float) -> DataFrame:
    """Pairs (src, dst) of places that lie close together and have alike names.

    ``places`` has id, latitude, longitude and grams (not empty).  Two places
    meet if they share a cell of a grid in space, so poles and the date line are
    nothing special, and one of the grams that come first by hash: so many of
    each name that two alike names must share one.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = CELL_WIDTH * max_km
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    first = F.size("grams") - F.ceil(F.size("grams") * min_similarity - 1e-9) + 1
    hashed = F.array_sort(F.transform("grams", lambda g: F.xxhash64(g)))
    near = places.withColumns({axis: EARTH_KM * at for axis, at in axes.items()}).withColumn("marks", F.slice(hashed, 1, F.least(first, F.size("grams"))))
    # Borders are widened by a millimetre against rounding.
    reach = max_km + 1e-6
    low, high = near, near
    for axis in axes:
        cells = F.sequence(F.floor((F.col(axis) - reach) / width), F.floor((F.col(axis) + reach) / width))
        low = low.withColumn(axis, F.explode(cells))
        high = high.withColumn(axis, F.floor(F.col(axis) / width))
    low, high = (side.withColumn("mark", F.explode("marks")).alias(name) for side, name in ((low, "a"), (high, "b")))
    pairs = low.join(high, [*axes, "mark"]).where("a.id < b.id")
    pairs = pairs.where(F.col("mark") == F.array_min(F.array_intersect("a.marks", "b.marks")))  # one meeting for each pair
    both = F.size(F.array_intersect("a.grams", "b.grams"))
    alike = both / (F.size("a.grams") + F.size("b.grams") - both) >= min_similarity
    close = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= max_km
    return pairs.where(alike & close).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def group_identities(records: DataFrame, max_km: float = 0.2, min_similarity: float = 0.4) -> DataFrame:
    """Groups of records that a chain of matches joins.

    ``records`` has source, record_id, name, latitude and longitude.  Two
    records match if they lie at most ``max_km`` apart and the Jaccard index of
    their names' grams is at least ``min_similarity``.  A record without a name,
    without valid coordinates or without grams matches nothing.

    Returns source, record_id, group_id (the group's smallest
    ``source:record_id``) and records (its size), for groups of two or more.
    Records with the same place and grams are matched as one.
    """
    if not 0 < min_similarity <= 1 or not 0 < max_km < math.pi * EARTH_KM:
        raise ValueError("min_similarity must be above 0 and at most 1, max_km above 0 and less than half way round the earth")
    spark = records.sparkSession
    known = records.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "source", "record_id", "latitude", "longitude", name_grams("name").alias("grams")).where(F.size("grams") > 0)
    key = F.concat_ws(":", "source", "record_id")
    places = known.groupBy("latitude", "longitude", "grams").agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("n"))
    work = session.new_work_dir(spark, "identities")
    places.write.parquet(f"{work}/places")
    places = read_dataset(spark, f"{work}/places", places.schema)
    edges = match_places(places.drop("n"), max_km, min_similarity)
    groups = connected_components(places, edges).withColumnRenamed("label", "group_id")
    sizes = places.join(groups, "id").groupBy("group_id").agg(F.sum("n").alias("records")).where("records > 1")
    members = places.join(groups, "id").join(sizes, "group_id").select("latitude", "longitude", "grams", "group_id", "records")
    return known.join(members, ["latitude", "longitude", "grams"]).select("source", "record_id", "group_id", "records")


def business_identities(spark: SparkSession, tables_dir: str, max_km: float = 0.2, min_similarity: float = 0.4) -> DataFrame:
    """Businesses of our export and of the partner's directory that are the same place under several ids."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    columns = ["record_id", "name", "latitude", "longitude"]
    own = E.cleaned(spark, tables_dir, "business").withColumnRenamed("business_id", "record_id").select(F.lit("export").alias("source"), *columns)
    listings = table(spark, tables_dir, "partner_listings").withColumn("record_id", F.col("listing_id").cast("string"))
    return group_identities(own.unionByName(listings.select(F.lit("partner").alias("source"), *columns)), max_km, min_similarity)


# ------------------------------------------------------- reference SQL

BUSINESS_IDENTITIES_SQL = rf"""
WITH RECURSIVE named AS (
  SELECT 'export' AS source, business_id AS record_id, name, latitude, longitude FROM ({E.CLEAN_BUSINESSES_SQL})
  UNION ALL
  SELECT 'partner', CAST(listing_id AS VARCHAR), name, latitude, longitude FROM partner_listings
),
plain AS (
  SELECT source || ':' || record_id AS id, source, record_id, radians(latitude) AS lat, radians(longitude) AS lon,
         regexp_replace(lower(name), '[^\pL\p{{Nd}}]', '', 'g') AS plain
  FROM named WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND name IS NOT NULL
),
places AS (SELECT *, list_distinct(list_transform(range(1, length(plain) - 1), lambda i: plain[i:i + 2])) AS grams FROM plain),
pairs AS (
  SELECT a.id AS a, b.id AS b FROM places a, places b, LATERAL (SELECT len(list_intersect(a.grams, b.grams)) AS n)
  WHERE n > 0 AND n / (len(a.grams) + len(b.grams) - n) >= 0.4
    AND 2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 0.2
),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a),
groups AS (SELECT a AS id, min(b) AS group_id, count(*) AS records FROM reached GROUP BY 1)
SELECT source, record_id, group_id, records FROM groups JOIN places USING (id) WHERE records > 1
"""
