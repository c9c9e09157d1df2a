"""Ratings of businesses that stay right while their reviews are corrected or moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions.columns import parse_timestamp
from reviewlake.functions.sqltext import lenient_timestamp
from reviewlake.sources.files import read_dataset
from reviewlake.streaming.streams import REVIEW_RAW_SCHEMA, STATS_SCHEMA, read_latest, run_available, stream_source

#: Parts that reviews and counts are stored in; a batch reads only those of the reviews and businesses it names.
PARTS = 64
#: What a review counts for.
WORTH = "business_id string, stars double, at bigint"
REVIEW_SCHEMA = f"review_id string, now struct<{WORTH}>, batch_id bigint, part int"
COUNT_SCHEMA = f"{WORTH}, n bigint, batch_id bigint, part int"


def store_batch(rows: DataFrame, key: str, folder: str, batch_id: int) -> None:
    """Write a batch's rows into its own folder, in parts by ``key``; a repeated batch replaces them."""
    part = F.pmod(F.hash(key), F.lit(PARTS)).alias("part")
    rows.select("*", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{folder}/batch_id={batch_id}")


def read_touched(spark: SparkSession, folder: str, schema: str, key: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """A batch's stored rows, and all rows up to that batch with the same keys."""
    rows = read_dataset(spark, folder, schema, ["batch_id", "part"]).where(F.col("batch_id") <= batch_id)
    new = rows.where(F.col("batch_id") == batch_id)
    touched = [r.part for r in new.select("part").distinct().collect()]
    return new, rows.where(F.col("part").isin(touched)).join(new.select(key).distinct(), key, "left_semi")


def ratings_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep count, mean stars and latest date of every business's current reviews.

    The table of reviews says what each review counts for, so a later row
    takes back exactly what the earlier one gave.  The table of counts says how
    many reviews of a business share a date and stars; from whole numbers,
    replaced values vanish without a trace, the latest date included.  Each
    batch adds its differences there and computes anew only the businesses
    concerned.  All it writes is keyed by its number, so a repeated batch
    counts nothing twice.
    """
    rows = stream_source(spark, source, REVIEW_RAW_SCHEMA, max_files_per_trigger).where("review_id is not null").select(
        "review_id", F.struct("_file", "_row").alias("place"),
        F.struct("business_id", "stars", F.unix_micros(parse_timestamp("date")).alias("at")).alias("now"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch.groupBy("review_id").agg(F.max_by("now", "place").alias("now")), "review_id", f"{out_dir}/reviews", batch_id)
        new, known = read_touched(spark, f"{out_dir}/reviews", REVIEW_SCHEMA, "review_id", batch_id)
        before = known.where(F.col("batch_id") < batch_id).groupBy("review_id").agg(F.max_by("now", "batch_id").alias("before"))
        changed = new.join(before, "review_id", "left").where(~F.col("now").eqNullSafe(F.col("before")))
        given = lambda worth, n: F.struct(F.col(worth).alias("w"), F.lit(n).cast("bigint").alias("n"))
        counted = changed.select(F.inline(F.array(given("now", 1), given("before", -1)))).select("w.*", "n").where("business_id is not null")
        counted = counted.groupBy("business_id", "stars", "at").agg(F.sum("n").alias("n")).where("n <> 0")
        store_batch(counted, "business_id", f"{out_dir}/counts", batch_id)
        _, held = read_touched(spark, f"{out_dir}/counts", COUNT_SCHEMA, "business_id", batch_id)
        held = held.groupBy("business_id", "stars", "at").agg(F.sum("n").alias("n"))
        rated = F.when(F.col("stars").isNotNull(), F.col("n"))
        held.groupBy("business_id").agg(
            F.sum("n").alias("reviews"), F.try_divide(F.sum(F.col("stars") * F.col("n")), F.sum(rated)).alias("stars_avg"),
            F.max(F.when(F.col("n") > 0, F.timestamp_micros("at"))).alias("last_review_at"),
        ).write.mode("overwrite").parquet(f"{out_dir}/ratings/batch_id={batch_id}")

    run_available(rows.writeStream.foreachBatch(handle), checkpoint)
    return read_latest(spark, f"{out_dir}/ratings", STATS_SCHEMA, ["business_id"]).where("reviews > 0")


def live_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the review export into ratings that follow every correction."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "live-ratings")
    return ratings_stream(spark, f"{tables_dir}/reviews.parquet", f"{root}/ratings", f"{root}/_checkpoint")


# ------------------------------------------------------- reference SQL

LIVE_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS reviews, avg(stars) AS stars_avg, max({lenient_timestamp('date')}) AS last_review_at
FROM (SELECT * FROM (SELECT *, row_number() OVER () AS place FROM reviews) WHERE review_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY place DESC) = 1)
WHERE business_id IS NOT NULL GROUP BY 1
"""
