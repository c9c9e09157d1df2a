"""Rank reviews by a search phrase, and businesses by fairly adjusted stars."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.plans.entities import cleaned


def occurrences(word: str) -> Column:
    """How often a word is in the array ``words``."""
    return F.size(F.filter("words", lambda x: x == word))


def search_reviews(reviews: DataFrame, phrase: str, k: int = 20) -> DataFrame:
    """The ``k`` reviews that match a phrase best by BM25, ranked from 1.

    Words are runs of letters, whatever their case.  Texts are reduced to word
    counts once; only those of reviews with a word of the phrase are scored.
    """
    wanted = sorted(set("".join(c if c.isalpha() else " " for c in phrase.lower()).split()))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    found = [occurrences(w).alias(f"f{i}") for i, w in enumerate(wanted)]
    counted = reviews.select("review_id", "business_id", words.alias("words")).where(F.size("words") > 0)
    counted = counted.select("review_id", "business_id", F.size("words").alias("length"), *found).checkpoint()
    totals = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"),
                         *[F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(wanted))]).first()
    score = F.lit(0.0)
    for i in range(len(wanted)):
        f, n = F.col(f"f{i}"), totals[f"n{i}"]
        rarity = math.log(1 + (totals.n - n + 0.5) / (n + 0.5))
        score += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(totals["mean"])))
    best = counted.select("review_id", "business_id", F.round(score, 6).alias("score")).where("score > 0")
    order = [F.desc("score"), F.asc("review_id")]
    best = best.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "review_id", "business_id", "score")


def review_search(spark: SparkSession, tables_dir: str, phrase: str = "friendly staff and great coffee", k: int = 20) -> DataFrame:
    """The reviews that best match a search phrase, best first."""
    reviews = cleaned(spark, tables_dir, "review")
    session.ensure_checkpoint_dir(spark)
    return search_reviews(reviews, phrase, k)


def adjust_ratings(reviews: DataFrame, penalty: float = 5, tolerance: float = 5e-5) -> DataFrame:
    """Each business's stars, corrected for its reviewers and for few reviews.

    A review's stars are the overall mean, an offset of the business and one of
    the user, by least squares with ``penalty`` on the squares of all offsets.
    The offsets of users and of businesses are solved in turn.  The penalty
    bounds how far an offset can be from the solution by how far the equations
    are from holding, so the loop ends when no offset is off by ``tolerance``.
    """
    rated = reviews.where("stars is not null")
    cells = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")).checkpoint()
    total = cells.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    mean = total.s / total.n if total.n else 0.0
    above = F.col("s") - mean * F.col("n")

    def solved(side: str, other: str, offsets: DataFrame) -> DataFrame:
        """Best offsets of one side, given those of the other."""
        rest = F.sum(above - F.col("n") * F.col("offset"))
        return cells.join(offsets.select(other, "offset"), other).groupBy(side).agg(
            (rest / (F.sum("n") + penalty)).alias("offset"), F.sum("n").alias("reviews"), F.sum("s").alias("stars"))

    businesses = cells.select("business_id").distinct().withColumn("offset", F.lit(0.0))
    while True:
        users = solved("user_id", "business_id", businesses)
        before = businesses.select("business_id", F.col("offset").alias("before"))
        businesses = solved("business_id", "user_id", users).join(before, "business_id").checkpoint()
        unmet = (F.col("reviews") + penalty) * (F.col("offset") - F.col("before"))
        if math.sqrt(businesses.agg(F.sum(unmet * unmet)).first()[0] or 0.0) <= penalty * tolerance:
            return businesses.select("business_id", "reviews", (F.col("stars") / F.col("reviews")).alias("stars_avg"),
                                     (mean + F.col("offset")).alias("stars_adjusted"))


def adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair ratings: harsh and lenient reviewers and small numbers evened out."""
    reviews = cleaned(spark, tables_dir, "review")
    session.ensure_checkpoint_dir(spark)
    return adjust_ratings(reviews)
