"""Reviews stored by where their business is, and read by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.plans import warehouse as W
from reviewlake.sources.files import table

#: Bits of each coordinate in a place's position on the curve (about 300 m).
CURVE_BITS = 16
#: Masks that move the bits of a 16-bit number to every second place.
SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))
COLUMNS = ["review_id", "business_id", "latitude", "longitude", "stars", "date", "text"]


def curve_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """A place's position on a Z-order curve, along which neighbours mostly stay together."""

    def spread(degrees: str, reach: int) -> Column:
        share = (F.col(degrees) + reach) / (2 * reach)
        x = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * ((1 << CURVE_BITS) - 1)).cast("long")
        for shift, mask in SPREAD:
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return x

    return F.shiftleft(spread(latitude, 90), 1).bitwiseOR(spread(longitude, 180))


def store_by_area(reviews: DataFrame, businesses: DataFrame, folder: str, files: int | None = None) -> None:
    """Store located reviews along the curve, and list the area that each file covers.

    Reviews of one place are split by id, so a hot business fills several files.
    Without a number of ``files``, adaptive execution sizes them.
    """
    places = businesses.where("latitude is not null and longitude is not null").select("business_id", "latitude", "longitude")
    located = reviews.join(places, "business_id").select(*COLUMNS).withColumn("position", curve_position())
    keys = ([files] if files else []) + ["position", "review_id"]
    located.repartitionByRange(*keys).sortWithinPartitions("position", "review_id").drop("position").write.parquet(f"{folder}/reviews")
    stored = reviews.sparkSession.read.schema(located.drop("position").schema).parquet(f"{folder}/reviews")
    areas = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east"))
    areas.coalesce(1).write.parquet(f"{folder}/areas")


def read_area(spark: SparkSession, folder: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """The reviews in a rectangle, bounds included, from only those files whose area touches it."""
    areas = spark.read.schema("file string, south double, north double, west double, east double").parquet(f"{folder}/areas")
    touched = areas.where((F.col("south") <= north) & (F.col("north") >= south) & (F.col("west") <= east) & (F.col("east") >= west))
    schema = "review_id string, business_id string, latitude double, longitude double, stars double, date timestamp, text string"
    files = [r.file for r in touched.select("file").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).where(F.col("latitude").between(south, north) & F.col("longitude").between(west, east))


def reviews_in_area(spark: SparkSession, tables_dir: str, south: float = 29.8, north: float = 30.2,
                    west: float = -118.2, east: float = -117.8) -> DataFrame:
    """Gold reviews of all businesses in a map rectangle, read from reviews stored by location."""
    session.prepare(spark)
    lake = W.new_lake(spark, "gold-areas")
    reviews = W.refresh_entity(table(spark, tables_dir, "reviews"), "review", lake)
    businesses = W.refresh_entity(table(spark, tables_dir, "businesses"), "business", lake)
    store_by_area(reviews, businesses, f"{lake.root}/areas")
    return read_area(spark, f"{lake.root}/areas", south, north, west, east)


# ------------------------------------------------------- reference SQL

REVIEWS_IN_AREA_SQL = f"""
SELECT review_id, business_id, b.latitude, b.longitude, r.stars, r.date, r.text
FROM ({W.GOLD_REVIEW_SQL}) r JOIN ({W.GOLD_BUSINESS_SQL}) b USING (business_id)
WHERE b.latitude BETWEEN 29.8 AND 30.2 AND b.longitude BETWEEN -118.2 AND -117.8
"""
