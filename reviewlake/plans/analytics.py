"""Analytic queries over the cleaned entities, for dashboards and checks.

All of them start from the silver rows (computed in the plan by the
entity cleaners) and are plain DataFrame aggregations, joins and windows.
Two habits keep them safe when one business or user holds a large share of
the rows:

* facts are aggregated per key *before* they are joined to a dimension, so a
  hot key reaches the join as one partially aggregated row per map task;
* per-group rankings are ``row_number() <= k`` filters, which Spark plans as
  a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import split_labels, strip_ws
from reviewlake.functions.sqltext import strip_white_space
from reviewlake.plans import entities as _E
from reviewlake.plans.entities import cleaned
from reviewlake.sources.files import table


def _reviews(spark, d):
    return cleaned(spark, d, "review")


def _businesses(spark, d):
    return cleaned(spark, d, "business")


def _users(spark, d):
    return cleaned(spark, d, "user")


def _tips(spark, d):
    return cleaned(spark, d, "tip")


def _checkins(spark, d):
    """Typed check-ins with both a business and a timestamp."""
    return cleaned(spark, d, "checkin").where(
        F.col("business_id").isNotNull() & F.col("timestamp").isNotNull()
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# ------------------------------------------------------------- businesses


def review_counts_by_business(reviews: DataFrame) -> DataFrame:
    """Reviews, star sum and star count per business (decomposable)."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_count"),
    )


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: reviews, stars, engagement, text length, first and last date."""
    r = _reviews(spark, tables_dir).where(F.col("business_id").isNotNull())
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("stars_count"),
        F.avg("stars").alias("stars_avg"),
        F.coalesce(F.sum("engagement"), F.lit(0)).cast("bigint").alias("engagement_sum"),
        F.avg("text_length").alias("text_length_avg"),
        F.min("date").alias("first_review_at"),
        F.max("date").alias("last_review_at"),
    )


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: businesses, share open, mean stars and reviews received."""
    b = _businesses(spark, tables_dir)
    per_business = review_counts_by_business(_reviews(spark, tables_dir)).select("business_id", "reviews")
    joined = b.join(per_business, "business_id", "left")
    return joined.groupBy(F.col("state_partition").alias("state")).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open")).alias("open_businesses"),
        (F.count_if(F.col("is_open")) / F.count(F.lit(1))).alias("open_share"),
        F.avg("stars").alias("stars_avg"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def city_top_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses of every city (case and padding ignored)."""
    b = _businesses(spark, tables_dir).where(F.col("city").isNotNull())
    per_business = review_counts_by_business(_reviews(spark, tables_dir)).select("business_id", "reviews")
    b = b.join(per_business, "business_id", "left").select(
        F.col("state_partition").alias("state"),
        F.lower(strip_ws("city")).alias("city"),
        "business_id", "name",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "stars",
    )
    order = [F.col("reviews").desc(), F.col("stars").desc_nulls_last(), F.col("business_id").asc()]
    return top_k(b, ["state", "city"], order, k).select(
        "state", "city", F.col("rank").cast("int").alias("rank"), "business_id", "name", "reviews", "stars"
    )


def business_labels(businesses: DataFrame) -> DataFrame:
    """One row per business and distinct category label."""
    return businesses.select("*", F.explode(split_labels("categories")).alias("category"))


def category_business_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category label: businesses, open businesses, mean stars."""
    lab = business_labels(_businesses(spark, tables_dir).select("business_id", "categories", "is_open", "stars"))
    return lab.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open")).alias("open_businesses"),
        F.avg("stars").alias("stars_avg"),
    )


def category_state_ratings(spark: SparkSession, tables_dir: str, min_reviews: int = 20) -> DataFrame:
    """Review ratings per category label and state, where reviews are many enough."""
    b = _businesses(spark, tables_dir).select("business_id", "categories", "state_partition")
    lab = business_labels(b).select("business_id", "category", F.col("state_partition").alias("state"))
    per_business = review_counts_by_business(_reviews(spark, tables_dir))
    joined = lab.join(per_business, "business_id", "inner")
    out = joined.groupBy("category", "state").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        (F.sum("stars_sum") / F.sum("stars_count")).alias("stars_avg"),
        F.count(F.lit(1)).alias("businesses"),
    )
    return out.where(F.col("reviews") >= min_reviews)


def business_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's distribution of review stars, with shares."""
    r = _reviews(spark, tables_dir).where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    h = r.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("business_id"))
    return h.select("business_id", "stars", "reviews", (F.col("reviews") / total).alias("share"))


def business_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned business with its review, tip and check-in activity."""
    b = _businesses(spark, tables_dir).select(
        "business_id", "name", "city", F.col("state_partition").alias("state"), "is_open", "stars"
    )
    r = review_counts_by_business(_reviews(spark, tables_dir)).select(
        "business_id", F.col("reviews"), (F.col("stars_sum") / F.col("stars_count")).alias("review_stars_avg")
    )
    t = _tips(spark, tables_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.sum("compliment_count").alias("tip_compliments")
    )
    c = _checkins(spark, tables_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.max("timestamp").alias("last_checkin_at")
    )
    out = b.join(r, "business_id", "left").join(t, "business_id", "left").join(c, "business_id", "left")
    return out.select(
        "business_id", "name", "city", "state", "is_open", "stars",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "review_stars_avg",
        F.coalesce("tips", F.lit(0)).cast("bigint").alias("tips"),
        F.coalesce("tip_compliments", F.lit(0)).cast("bigint").alias("tip_compliments"),
        F.coalesce("checkins", F.lit(0)).cast("bigint").alias("checkins"),
        "last_checkin_at",
    )


def tip_business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: tips, distinct tippers, compliments, first/last tip, length."""
    t = _tips(spark, tables_dir)
    return t.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("bigint").alias("compliments"),
        F.min("date").alias("first_tip_at"),
        F.max("date").alias("last_tip_at"),
        F.avg(F.char_length("text")).alias("text_length_avg"),
    )


# Pattern of one day's opening hours, e.g. 8:0-22:30.
HOURS_PATTERN = r"^(0|[1-9]\d?):(0|[1-9]\d?)-(0|[1-9]\d?):(0|[1-9]\d?)$"


def _day_minutes(v: Column) -> tuple[Column, Column, Column]:
    """(listed, equal, unparseable, minutes) parts of one hours value."""
    s = strip_ws(v)
    parts = [F.regexp_extract(s, HOURS_PATTERN, i).try_cast("int") for i in range(1, 5)]
    h1, m1, h2, m2 = parts
    ok = s.rlike(HOURS_PATTERN) & (h1 <= 23) & (h2 <= 23) & (m1 <= 59) & (m2 <= 59)
    open_m = h1 * 60 + m1
    close_m = h2 * 60 + m2
    minutes = (
        F.when(~ok, F.lit(0))
        .when(close_m > open_m, close_m - open_m)
        .when(close_m < open_m, close_m + 1440 - open_m)
        .otherwise(F.lit(0))
    )
    listed = v.isNotNull()
    return ok & (close_m == open_m), listed & ~ok, F.when(listed, minutes).otherwise(F.lit(0))


def weekly_open_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes open per week from the seven opening-hours strings."""
    b = _businesses(spark, tables_dir)
    fields = [f.name for f in b.schema["hours"].dataType.fields]
    listed, equal, bad, minutes = [], [], [], []
    for f in fields:
        v = F.col("hours").getField(f)
        e, u, m = _day_minutes(v)
        listed.append(F.when(v.isNotNull(), 1).otherwise(0))
        equal.append(F.when(F.coalesce(e, F.lit(False)), 1).otherwise(0))
        bad.append(F.when(F.coalesce(u, F.lit(False)), 1).otherwise(0))
        minutes.append(F.coalesce(m, F.lit(0)))

    def total(xs):
        out = xs[0]
        for x in xs[1:]:
            out = out + x
        return out

    return b.select(
        "business_id",
        total(listed).cast("int").alias("days_listed"),
        total(equal).cast("int").alias("days_equal"),
        total(bad).cast("int").alias("days_unparseable"),
        total(minutes).cast("bigint").alias("open_minutes"),
    )


def business_attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business and attribute that is set, with a cleaned value."""
    b = _businesses(spark, tables_dir)
    fields = [f.name for f in b.schema["attributes"].dataType.fields]
    pairs = F.array(*[
        F.struct(F.lit(f).alias("attribute"), F.col("attributes").getField(f).alias("value")) for f in fields
    ])
    out = b.where(F.col("attributes").isNotNull()).select("business_id", F.explode(pairs).alias("p"))
    out = out.select("business_id", "p.attribute", "p.value").where(F.col("value").isNotNull())
    clean = F.regexp_replace(F.regexp_replace(strip_ws("value"), r"^u?'", ""), r"'$", "")
    out = out.withColumn("clean", clean)
    flag = F.when(F.col("clean") == "True", F.lit(True)).when(F.col("clean") == "False", F.lit(False))
    return out.withColumn("flag", flag)


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that differ only in case or padding, with a canonical one."""
    b = _businesses(spark, tables_dir).where(F.col("city").isNotNull())
    g = b.groupBy(
        F.col("state_partition").alias("state"),
        F.lower(strip_ws("city")).alias("city_key"),
        F.col("city").alias("variant"),
    ).agg(F.count(F.lit(1)).alias("businesses"))
    w = Window.partitionBy("state", "city_key").orderBy(F.col("businesses").desc(), F.col("variant").asc())
    return g.withColumn("canonical", F.row_number().over(w) == 1)


def category_pairs(spark: SparkSession, tables_dir: str, min_support: int = 5) -> DataFrame:
    """Label pairs carried together by enough businesses, with their lift.

    Pairs are formed within one business's own label list, never across
    businesses, so the work is linear in the businesses.
    """
    b = _businesses(spark, tables_dir).select("business_id", split_labels("categories").alias("labels"))
    b = b.where(F.array_size("labels") > 0)
    counts = b.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    pairs = b.select(F.explode(F.flatten(F.transform(
        "labels",
        lambda a: F.transform(F.filter("labels", lambda x: a < x), lambda x: F.struct(a.alias("a"), x.alias("b"))),
    ))).alias("p"))
    together = pairs.groupBy(F.col("p.a").alias("label_a"), F.col("p.b").alias("label_b")).agg(
        F.count(F.lit(1)).alias("businesses")
    ).where(F.col("businesses") >= min_support)
    total = b.agg(F.count(F.lit(1))).first()[0]
    ca = counts.select(F.col("label").alias("label_a"), F.col("n").alias("na"))
    cb = counts.select(F.col("label").alias("label_b"), F.col("n").alias("nb"))
    out = together.join(ca, "label_a").join(cb, "label_b")
    return out.select(
        "label_a", "label_b", "businesses",
        (F.col("businesses") * F.lit(float(total)) / (F.col("na") * F.col("nb"))).alias("lift"),
    )


def geo_grid_density(spark: SparkSession, tables_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Businesses per map grid cell."""
    b = _businesses(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return b.groupBy(
        F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open")).alias("open_businesses"),
        F.avg("stars").alias("stars_avg"),
    )


def business_review_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared review count of each business against the reviews present."""
    b = _businesses(spark, tables_dir).select("business_id", F.col("review_count").alias("declared"))
    per_business = review_counts_by_business(_reviews(spark, tables_dir)).select("business_id", "reviews")
    out = b.join(per_business, "business_id", "left")
    actual = F.coalesce("reviews", F.lit(0)).cast("bigint")
    return out.select("business_id", "declared", actual.alias("actual"),
                      (actual - F.col("declared")).cast("bigint").alias("difference"))


def user_review_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared review count of each user against the reviews present."""
    u = _users(spark, tables_dir).select("user_id", F.col("review_count").alias("declared"))
    per_user = _reviews(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    out = u.join(per_user, "user_id", "left")
    actual = F.coalesce("reviews", F.lit(0)).cast("bigint")
    return out.select("user_id", "declared", actual.alias("actual"),
                      (actual - F.col("declared")).alias("difference"))


def _orphans(facts: DataFrame, col: str, ids: DataFrame, source: str) -> DataFrame:
    """refs, orphans and distinct orphans of one reference column.

    Facts are counted per referenced id before the join, so the join sees
    one row per id however hot it is.
    """
    per_id = facts.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    known = ids.select(F.col(ids.columns[0]).alias("id")).distinct().withColumn("known", F.lit(True))
    joined = per_id.join(known, "id", "left")
    return joined.agg(
        F.sum("n").alias("refs"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("orphans"),
        F.count_if(F.col("known").isNull()).alias("distinct_orphans"),
    ).select(
        F.lit(source).alias("source"), F.lit(col).alias("column_name"),
        F.coalesce("refs", F.lit(0)).cast("bigint").alias("refs"),
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
        F.col("distinct_orphans").cast("bigint"),
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and tips pointing at businesses or users missing after cleaning."""
    r = _reviews(spark, tables_dir)
    t = _tips(spark, tables_dir)
    b = _businesses(spark, tables_dir).select("business_id")
    u = _users(spark, tables_dir).select("user_id")
    parts = [
        _orphans(r, "business_id", b, "review"),
        _orphans(r, "user_id", u, "review"),
        _orphans(t, "business_id", b, "tip"),
        _orphans(t, "user_id", u, "tip"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reviews


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids occurring more than once in the raw export, and whether copies differ."""
    raw = table(spark, tables_dir, "reviews").where(F.col("review_id").isNotNull())
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("review_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") >= 2).withColumn("has_edits", F.col("distinct_versions") > 1)


def repeat_reviewer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who reviewed one business more than once, with the rating change."""
    r = _reviews(spark, tables_dir)
    g = r.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("date").alias("first_at"),
        F.max("date").alias("last_at"),
        F.count("date").alias("dated"),
        F.min(F.when(F.col("date").isNotNull(), F.struct("date", "review_id", "stars"))).alias("first_r"),
        F.max(F.when(F.col("date").isNotNull(), F.struct("date", "review_id", "stars"))).alias("last_r"),
    )
    change = F.when(F.col("dated") >= 2, F.col("last_r.stars") - F.col("first_r.stars"))
    return g.where(F.col("reviews") >= 2).select(
        "user_id", "business_id", "reviews", "first_at", "last_at", change.alias("stars_change")
    )


def review_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review volume, ratings, engagement and active users and businesses per year."""
    r = _reviews(spark, tables_dir)
    return r.groupBy(F.col("year_partition").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("stars_avg"),
        F.avg("engagement").alias("engagement_avg"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("business_id").alias("distinct_businesses"),
    )


def state_monthly_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per state and month, with the same month a year earlier."""
    r = _reviews(spark, tables_dir).where(F.col("date").isNotNull())
    per = r.groupBy("business_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c")
    )
    b = _businesses(spark, tables_dir).select("business_id", F.col("state_partition").alias("state"))
    m = per.join(b, "business_id").groupBy("state", "month").agg(
        F.sum("n").cast("bigint").alias("reviews"), (F.sum("s") / F.sum("c")).alias("stars_avg")
    )
    prev = m.select("state", F.add_months("month", 12).alias("month"), F.col("reviews").alias("prev"))
    out = m.join(prev, ["state", "month"], "left")
    return out.select(
        "state", F.col("month").cast("date").alias("month"), "reviews", "stars_avg",
        F.coalesce("prev", F.lit(0)).cast("bigint").alias("reviews_prev_year"),
    )


def rolling_business_rating(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Each review with its business's mean of the last ten ratings.

    Positions come from a two-level numbering and the trailing mean from an
    equi-join on (business, position), so a hot business is never sorted
    or averaged whole in one task.
    """
    from reviewlake.operators.sequences import sequence_positions, trailing_mean

    r = _reviews(spark, tables_dir).where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull() & F.col("stars").isNotNull()
    ).select("review_id", "business_id", "date", "stars")
    r = sequence_positions(r, "business_id", "date", "review_id", out="position")
    r = trailing_mean(r, "business_id", "position", "stars", width, "rolling_avg")
    return r.select("review_id", "business_id", "date", "position", "rolling_avg")


def first_review_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first review and how many days after sign-up it came."""
    r = _reviews(spark, tables_dir).where(F.col("date").isNotNull())
    first = r.groupBy("user_id").agg(
        F.min(F.struct("date", "review_id", "business_id", "stars")).alias("f")
    ).select("user_id", "f.*")
    u = _users(spark, tables_dir).select("user_id", "member_since")
    out = first.join(u, "user_id", "left")
    secs = F.unix_micros("date") - F.unix_micros("member_since")
    days = F.floor(secs / F.lit(86400 * 1000000)).cast("bigint")
    return out.select("user_id", "review_id", "business_id", "date", "stars", days.alias("days_after_signup"))


def text_length_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text length statistics per star rating, with the lower median."""
    r = _reviews(spark, tables_dir).where(F.col("stars").isNotNull())
    return r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("text_length").alias("length_avg"),
        F.min("text_length").alias("length_min"),
        F.max("text_length").alias("length_max"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY text_length)").cast("int").alias("length_median"),
    )


# Letters-only words, after Unicode lower-casing.
WORD_PATTERN = r"\p{L}+"


def top_words_by_stars(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent words of reviews for each star rating."""
    r = _reviews(spark, tables_dir).where(F.col("stars").isNotNull() & F.col("text").isNotNull())
    words = r.select("stars", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)).alias("word"))
    counts = words.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    return top_k(counts, ["stars"], order, k).select(
        "stars", F.col("rank").cast("int").alias("rank"), "word", "occurrences"
    )


def review_sample_by_stars(spark: SparkSession, tables_dir: str, target: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable sample with about ``target`` reviews per star rating.

    The few counts go to the reviews, so the texts of one rating never meet in one task.
    """
    from reviewlake.functions.columns import hash_unit

    r = _reviews(spark, tables_dir).where(F.col("stars").isNotNull())
    n = r.groupBy("stars").agg(F.count(F.lit(1)).alias("n"))
    frac = F.least(F.lit(1.0), F.lit(float(target)) / F.col("n"))
    out = r.join(F.broadcast(n), "stars").where(hash_unit("review_id", seed) < frac * F.lit(4294967296.0))
    return out.select("review_id", "business_id", "stars", "text")


# ------------------------------------------------------------------ users


def user_engagement_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k users with most votes received."""
    u = _users(spark, tables_dir).where(F.col("engagement").isNotNull())
    order = [F.col("engagement").desc(), F.col("review_count").desc_nulls_last(), F.col("user_id").asc()]
    top = u.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "name", "engagement", "review_count",
    )


def elite_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elite users per elite year, from the packed elite lists."""
    u = table(spark, tables_dir, "users").where(F.col("user_id").isNotNull())
    fixed = F.replace(F.col("elite"), F.lit("20,20"), F.lit("2020"))
    years = F.filter(F.transform(F.split(fixed, ","), lambda t: strip_ws(t)), lambda t: t.rlike("^[0-9]{4}$"))
    pairs = u.select("user_id", F.explode(years).alias("year")).distinct()
    return pairs.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("elite_users"))


def friend_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per power-of-two bucket of friend count (-1 for no list)."""
    n = F.col("nb_friends").cast("bigint")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("bigint")
    fixed = F.when(guess * 2 <= n, guess * 2).when(guess > n, guess / 2).otherwise(guess).cast("bigint")
    bucket = F.when(n < 1, F.lit(-1)).otherwise(fixed).cast("bigint")
    u = _users(spark, tables_dir)
    return u.groupBy(bucket.alias("bucket_lo")).agg(F.count(F.lit(1)).alias("users"))


def signup_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each sign-up year review in each later year."""
    u = _users(spark, tables_dir).where(F.col("year_partition").isNotNull()).select(
        "user_id", F.col("year_partition").alias("signup_year")
    )
    sizes = u.groupBy("signup_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    r = _reviews(spark, tables_dir).where(F.col("year_partition").isNotNull())
    per_user = r.groupBy("user_id", F.col("year_partition").alias("review_year")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(u, "user_id")
    out = joined.groupBy("signup_year", "review_year").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.count(F.lit(1)).alias("reviewers")
    )
    return out.join(sizes, "signup_year")


def user_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned user with their reviewing and tipping activity."""
    u = _users(spark, tables_dir).select("user_id", "name", "member_since", "nb_friends")
    r = _reviews(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_id").alias("businesses_reviewed"),
        F.avg("stars").alias("review_stars_avg"),
        F.max("date").alias("last_review"),
    )
    t = _tips(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tips"), F.max("date").alias("last_tip")
    )
    out = u.join(r, "user_id", "left").join(t, "user_id", "left")
    return out.select(
        "user_id", "name", "member_since", "nb_friends",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("businesses_reviewed", F.lit(0)).cast("bigint").alias("businesses_reviewed"),
        "review_stars_avg",
        F.coalesce("tips", F.lit(0)).cast("bigint").alias("tips"),
        F.greatest("last_review", "last_tip").alias("last_active_at"),
    )


# ------------------------------------------------------------- check-ins


def checkin_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business by weekday (1 = Monday) and hour, with shares."""
    c = _checkins(spark, tables_dir)
    weekday = ((F.dayofweek("timestamp") + 5) % 7 + 1).cast("int")
    g = c.groupBy("business_id", weekday.alias("weekday"), F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("checkins")
    )
    total = F.sum("checkins").over(Window.partitionBy("business_id"))
    return g.withColumn("share", F.col("checkins") / total)


def checkin_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business per day, with a running total."""
    c = _checkins(spark, tables_dir)
    g = c.groupBy("business_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("checkins"))
    w = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("running_total", F.sum("checkins").over(w).cast("bigint"))


def checkin_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: check-ins, first and last, longest gap and where it began.

    Gaps are found in two levels so no business is sorted whole in one task:
    within each business-day (a window over that day's check-ins), then
    between consecutive days (a window over per-day first and last times).
    """
    c = _checkins(spark, tables_dir).select("business_id", "timestamp", F.to_date("timestamp").alias("day"))
    w_in = Window.partitionBy("business_id", "day").orderBy("timestamp")
    prev = F.lag("timestamp").over(w_in)
    inner = c.select(
        "business_id", "day", "timestamp",
        (F.unix_micros("timestamp") - F.unix_micros(prev)).alias("gap_us"),
        prev.alias("gap_start"),
    )
    per_day = inner.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.min(F.when(F.col("gap_us").isNotNull(), F.struct((-F.col("gap_us")).alias("neg"), F.col("gap_start").alias("start")))).alias("best_in"),
    )
    w_days = Window.partitionBy("business_id").orderBy("day")
    prev_last = F.lag("last_at").over(w_days)
    cross = per_day.select(
        "*",
        F.when(prev_last.isNotNull(), F.struct(
            (-(F.unix_micros("first_at") - F.unix_micros(prev_last))).alias("neg"), prev_last.alias("start")
        )).alias("best_cross"),
    )
    out = cross.groupBy("business_id").agg(
        F.sum("n").cast("bigint").alias("checkins"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min(F.least("best_in", "best_cross")).alias("best"),
    )
    return out.select(
        "business_id", "checkins", "first_at", "last_at",
        F.floor(-F.col("best.neg") / F.lit(1000000)).cast("bigint").alias("max_gap_seconds"),
        F.col("best.start").alias("longest_gap_start"),
    )


def top_checkin_businesses_by_state(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most visited businesses of each state."""
    per = _checkins(spark, tables_dir).groupBy("business_id").agg(F.count(F.lit(1)).alias("checkins"))
    b = _businesses(spark, tables_dir).select("business_id", "name", F.col("state_partition").alias("state"))
    joined = per.join(b, "business_id")
    order = [F.col("checkins").desc(), F.col("business_id").asc()]
    return top_k(joined, ["state"], order, k).select(
        "state", F.col("rank").cast("int").alias("rank"), "business_id", "name", "checkins"
    )


# ---------------------------------------------------------- approximations


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str, log2_registers: int = 14) -> DataFrame:
    """Per business: exact review count and an estimate of its distinct reviewers.

    The sketch holds the users themselves while they are few, so small counts
    are near exact and small businesses send little through the shuffle.
    """
    r = _reviews(spark, tables_dir).where(F.col("business_id").isNotNull())
    g = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers)).alias("est"),
    )
    return g.select("business_id", "reviews", F.least("est", "reviews").cast("bigint").alias("distinct_reviewers"))


def approx_length_quantiles_by_state(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of review length per state from mergeable sketches."""
    per = _reviews(spark, tables_dir).where(F.col("text_length").isNotNull()).select("business_id", "text_length")
    b = _businesses(spark, tables_dir).select("business_id", F.col("state_partition").alias("state"))
    g = per.join(b, "business_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("text_length", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "state", "reviews",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_checkin_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Businesses drawing at least ``share`` of all check-ins.

    One scan feeds a sketch that tracks a fixed number of businesses, enough
    for errors far below half of ``share``, so memory does not grow with the
    number of businesses.
    """
    k = math.ceil(1 / share) + 1
    top = F.expr(f"approx_top_k(business_id, {k}, {100 * k})").alias("top")
    found = _checkins(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"), top).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias("business_id"), F.col("t.count").alias("checkins_estimate"))


# ------------------------------------------------------- reference SQL
# What the queries return, stated in plain SQL over the raw export tables.


_R = _E.CLEAN_REVIEWS_SQL
_B = _E.CLEAN_BUSINESSES_SQL
_U = _E.CLEAN_USERS_SQL
_T = _E.CLEAN_TIPS_SQL
_C = f"SELECT * FROM ({_E.TYPED_CHECKINS_SQL}) WHERE business_id IS NOT NULL AND timestamp IS NOT NULL"
_LABELS = ("list_distinct(list_filter(list_transform(string_split(categories, ','), "
           "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> ''))")

BUSINESS_REVIEW_STATS_SQL = f"""
SELECT business_id, count(*) AS reviews, count(stars) AS stars_count, avg(stars) AS stars_avg,
       CAST(coalesce(sum(engagement), 0) AS BIGINT) AS engagement_sum, avg(text_length) AS text_length_avg,
       min(date) AS first_review_at, max(date) AS last_review_at
FROM ({_R}) WHERE business_id IS NOT NULL GROUP BY business_id
"""

STATE_SUMMARY_SQL = f"""
SELECT b.state_partition AS state, count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses,
       count(*) FILTER (WHERE is_open) / count(*) AS open_share, avg(stars) AS stars_avg,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews
FROM ({_B}) b LEFT JOIN (SELECT business_id, count(*) AS n FROM ({_R}) GROUP BY 1) r USING (business_id)
GROUP BY 1
"""

CATEGORY_BUSINESS_COUNTS_SQL = f"""
SELECT category, count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses, avg(stars) AS stars_avg
FROM (SELECT is_open, stars, unnest({_LABELS}) AS category FROM ({_B}))
GROUP BY 1
"""

BUSINESS_STAR_HISTOGRAM_SQL = f"""
SELECT business_id, stars, reviews, reviews / sum(reviews) OVER (PARTITION BY business_id) AS share
FROM (SELECT business_id, stars, count(*) AS reviews FROM ({_R})
      WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY 1, 2)
"""

TIP_BUSINESS_SUMMARY_SQL = f"""
SELECT business_id, count(*) AS tips, count(DISTINCT user_id) AS distinct_users,
       CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS compliments, min(date) AS first_tip_at,
       max(date) AS last_tip_at, avg(length(text)) AS text_length_avg
FROM ({_T}) GROUP BY 1
"""

REVIEW_YEARLY_TREND_SQL = f"""
SELECT year_partition AS year, count(*) AS reviews, avg(stars) AS stars_avg, avg(engagement) AS engagement_avg,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT business_id) AS distinct_businesses
FROM ({_R}) GROUP BY 1
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions, count(*) > 1 AS has_edits
FROM (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n
      FROM reviews WHERE review_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(n) >= 2
"""

BUSINESS_REVIEW_COUNT_CHECK_SQL = f"""
SELECT business_id, review_count AS declared, CAST(coalesce(n, 0) AS BIGINT) AS actual,
       CAST(coalesce(n, 0) - review_count AS BIGINT) AS difference
FROM ({_B}) LEFT JOIN (SELECT business_id, count(*) AS n FROM ({_R}) GROUP BY 1) USING (business_id)
"""

USER_REVIEW_COUNT_CHECK_SQL = f"""
SELECT user_id, review_count AS declared, CAST(coalesce(n, 0) AS BIGINT) AS actual,
       CAST(coalesce(n, 0) - review_count AS BIGINT) AS difference
FROM ({_U}) LEFT JOIN (SELECT user_id, count(*) AS n FROM ({_R}) GROUP BY 1) USING (user_id)
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
       count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses, avg(stars) AS stars_avg
FROM ({_B}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

CHECKIN_HOUR_PROFILE_SQL = f"""
SELECT business_id, weekday, hour, checkins, checkins / sum(checkins) OVER (PARTITION BY business_id) AS share
FROM (SELECT business_id, CAST(isodow(timestamp) AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour,
             count(*) AS checkins FROM ({_C}) GROUP BY 1, 2, 3)
"""

CHECKIN_DAILY_COUNTS_SQL = f"""
SELECT business_id, day, checkins,
       CAST(sum(checkins) OVER (PARTITION BY business_id ORDER BY day) AS BIGINT) AS running_total
FROM (SELECT business_id, CAST(timestamp AS DATE) AS day, count(*) AS checkins FROM ({_C}) GROUP BY 1, 2)
"""

CHECKIN_GAP_STATS_SQL = f"""
SELECT business_id, count(*) AS checkins, min(timestamp) AS first_at, max(timestamp) AS last_at,
       max(gap) AS max_gap_seconds,
       arg_min(prev, [-gap, epoch_us(prev)]) FILTER (WHERE gap IS NOT NULL) AS longest_gap_start
FROM (SELECT business_id, timestamp, lag(timestamp) OVER w AS prev,
             CAST(epoch(timestamp) - epoch(lag(timestamp) OVER w) AS BIGINT) AS gap
      FROM ({_C}) WINDOW w AS (PARTITION BY business_id ORDER BY timestamp))
GROUP BY 1
"""

TOP_CHECKIN_BUSINESSES_BY_STATE_SQL = f"""
SELECT state, CAST(rank AS INTEGER) AS rank, business_id, name, checkins FROM (
  SELECT b.state_partition AS state, business_id, b.name, c.n AS checkins,
         row_number() OVER (PARTITION BY b.state_partition ORDER BY c.n DESC, business_id) AS rank
  FROM (SELECT business_id, count(*) AS n FROM ({_C}) GROUP BY 1) c JOIN ({_B}) b USING (business_id)
) WHERE rank <= 5
"""

FIRST_REVIEW_PER_USER_SQL = f"""
SELECT f.user_id, review_id, business_id, date, stars,
       CAST(floor((epoch_us(date) - epoch_us(u.member_since)) / 86400000000.0) AS BIGINT) AS days_after_signup
FROM (SELECT user_id, arg_min(review_id, struct_pack(d := date, r := review_id)) AS rid FROM ({_R})
      WHERE date IS NOT NULL GROUP BY 1) f0
JOIN ({_R}) f ON f.review_id = f0.rid
LEFT JOIN ({_U}) u ON u.user_id = f.user_id
"""

TEXT_LENGTH_BY_STARS_SQL = f"""
SELECT stars, count(*) AS reviews, avg(text_length) AS length_avg, min(text_length) AS length_min,
       max(text_length) AS length_max, CAST(quantile_disc(text_length, 0.5) AS INTEGER) AS length_median
FROM ({_R}) WHERE stars IS NOT NULL GROUP BY 1
"""

USER_ENGAGEMENT_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, review_count DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, name, engagement, review_count
FROM ({_U}) WHERE engagement IS NOT NULL
QUALIFY rank <= 100
"""

ELITE_YEAR_COUNTS_SQL = """
SELECT CAST(y AS INTEGER) AS year, count(DISTINCT user_id) AS elite_users
FROM (SELECT user_id, regexp_replace(unnest(string_split(replace(elite, '20,20', '2020'), ',')), '^\\s+|\\s+$', '', 'g') AS y
      FROM users WHERE user_id IS NOT NULL)
WHERE regexp_matches(y, '^[0-9]{4}$') GROUP BY 1
"""

FRIEND_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN nb_friends < 1 THEN -1 ELSE 1 << CAST(floor(log2(nb_friends)) AS INTEGER) END AS BIGINT) AS bucket_lo,
       count(*) AS users
FROM ({_U}) GROUP BY 1
"""

REPEAT_REVIEWER_PAIRS_SQL = f"""
SELECT user_id, business_id, count(*) AS reviews, min(date) AS first_at, max(date) AS last_at,
       CASE WHEN count(date) >= 2 THEN
         arg_max_null(stars, struct_pack(d := date, r := review_id)) FILTER (WHERE date IS NOT NULL)
         - arg_min_null(stars, struct_pack(d := date, r := review_id)) FILTER (WHERE date IS NOT NULL) END AS stars_change
FROM ({_R}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

_CITY_KEY = f"lower({strip_white_space('city')})"
_PER_BUSINESS = f"SELECT business_id, count(*) AS n, sum(stars) AS s, count(stars) AS c FROM ({_R}) GROUP BY 1"

CITY_TOP_BUSINESSES_SQL = f"""
SELECT state, city, CAST(rank AS INTEGER) AS rank, business_id, name, reviews, stars FROM (
  SELECT state_partition AS state, {_CITY_KEY} AS city, business_id, name,
         CAST(coalesce(n, 0) AS BIGINT) AS reviews, stars,
         row_number() OVER (PARTITION BY state_partition, {_CITY_KEY}
                            ORDER BY coalesce(n, 0) DESC, stars DESC NULLS LAST, business_id) AS rank
  FROM ({_B}) LEFT JOIN ({_PER_BUSINESS}) USING (business_id) WHERE city IS NOT NULL
) WHERE rank <= 10
"""

CATEGORY_STATE_RATINGS_SQL = f"""
SELECT category, state, CAST(sum(n) AS BIGINT) AS reviews, sum(s) / sum(c) AS stars_avg, count(*) AS businesses
FROM (SELECT business_id, state_partition AS state, unnest({_LABELS}) AS category FROM ({_B}))
JOIN ({_PER_BUSINESS}) USING (business_id)
GROUP BY 1, 2 HAVING sum(n) >= 20
"""

BUSINESS_360_SQL = f"""
SELECT business_id, name, city, state_partition AS state, is_open, stars,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, r.s / r.c AS review_stars_avg,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tips, CAST(coalesce(t.comp, 0) AS BIGINT) AS tip_compliments,
       CAST(coalesce(k.n, 0) AS BIGINT) AS checkins, k.last AS last_checkin_at
FROM ({_B}) b
LEFT JOIN ({_PER_BUSINESS}) r USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS n, sum(compliment_count) AS comp FROM ({_T}) GROUP BY 1) t USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS n, max(timestamp) AS last FROM ({_C}) GROUP BY 1) k USING (business_id)
"""

USER_360_SQL = f"""
SELECT user_id, name, member_since, nb_friends, CAST(coalesce(r.n, 0) AS BIGINT) AS reviews,
       CAST(coalesce(r.nb, 0) AS BIGINT) AS businesses_reviewed, r.avg_stars AS review_stars_avg,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tips,
       CASE WHEN r.last IS NULL THEN t.last WHEN t.last IS NULL THEN r.last ELSE greatest(r.last, t.last) END
         AS last_active_at
FROM ({_U}) u
LEFT JOIN (SELECT user_id, count(*) AS n, count(DISTINCT business_id) AS nb, avg(stars) AS avg_stars,
                  max(date) AS last FROM ({_R}) GROUP BY 1) r USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n, max(date) AS last FROM ({_T}) GROUP BY 1) t USING (user_id)
"""

ORPHAN_REFERENCES_SQL = f"""
WITH r AS ({_R}), t AS ({_T}), b AS (SELECT business_id AS id FROM ({_B})), u AS (SELECT user_id AS id FROM ({_U})),
refs AS (
  SELECT 'review' AS source, 'business_id' AS column_name, business_id AS id FROM r
  UNION ALL SELECT 'review', 'user_id', user_id FROM r
  UNION ALL SELECT 'tip', 'business_id', business_id FROM t
  UNION ALL SELECT 'tip', 'user_id', user_id FROM t
)
SELECT source, column_name, count(*) AS refs,
       count(*) FILTER (WHERE NOT known) AS orphans,
       count(DISTINCT id) FILTER (WHERE NOT known) AS distinct_orphans
FROM (SELECT source, column_name, id,
             CASE WHEN column_name = 'business_id' THEN id IN (SELECT id FROM b) ELSE id IN (SELECT id FROM u) END AS known
      FROM refs WHERE id IS NOT NULL)
GROUP BY 1, 2
"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH u AS (SELECT user_id, year_partition AS signup_year FROM ({_U}) WHERE year_partition IS NOT NULL),
sizes AS (SELECT signup_year, count(*) AS cohort_size FROM u GROUP BY 1)
SELECT signup_year, r.year_partition AS review_year, count(*) AS reviews, count(DISTINCT r.user_id) AS reviewers,
       any_value(cohort_size) AS cohort_size
FROM ({_R}) r JOIN u USING (user_id) JOIN sizes USING (signup_year)
WHERE r.year_partition IS NOT NULL GROUP BY 1, 2
"""

STATE_MONTHLY_REVIEWS_SQL = f"""
WITH m AS (
  SELECT b.state_partition AS state, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS reviews,
         avg(r.stars) AS stars_avg
  FROM ({_R}) r JOIN ({_B}) b USING (business_id) WHERE r.date IS NOT NULL GROUP BY 1, 2
)
SELECT m.state, m.month, m.reviews, m.stars_avg, CAST(coalesce(p.reviews, 0) AS BIGINT) AS reviews_prev_year
FROM m LEFT JOIN m p ON p.state = m.state AND p.month = m.month - INTERVAL 12 MONTH
"""

CITY_NAME_VARIANTS_SQL = f"""
SELECT state, city_key, variant, businesses,
       row_number() OVER (PARTITION BY state, city_key ORDER BY businesses DESC, variant) = 1 AS canonical
FROM (SELECT state_partition AS state, {_CITY_KEY} AS city_key, city AS variant, count(*) AS businesses
      FROM ({_B}) WHERE city IS NOT NULL GROUP BY 1, 2, 3)
"""

TOP_WORDS_BY_STARS_SQL = f"""
SELECT stars, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT stars, word, count(*) AS occurrences,
         row_number() OVER (PARTITION BY stars ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT stars, unnest(regexp_extract_all(lower(text), '\\pL+')) AS word FROM ({_R})
        WHERE stars IS NOT NULL AND text IS NOT NULL)
  GROUP BY 1, 2
) WHERE rank <= 20
"""

ROLLING_BUSINESS_RATING_SQL = f"""
SELECT review_id, business_id, date,
       row_number() OVER w AS position,
       avg(stars) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM ({_R}) WHERE business_id IS NOT NULL AND date IS NOT NULL AND stars IS NOT NULL
WINDOW w AS (PARTITION BY business_id ORDER BY date, review_id)
"""

REVIEW_SAMPLE_BY_STARS_SQL = f"""
SELECT review_id, business_id, stars, text FROM (
  SELECT *, count(*) OVER (PARTITION BY stars) AS n FROM ({_R}) WHERE stars IS NOT NULL
)
WHERE CAST(('0x' || substr(md5('0:' || review_id), 1, 8)) AS UBIGINT) < least(1.0, 1000.0 / n) * 4294967296.0
"""

_DAY_OK = "regexp_full_match({v}, '(\\d{{1,2}}):(\\d{{1,2}})-(\\d{{1,2}}):(\\d{{1,2}})')"


def _day_sql(field: str) -> tuple[str, str, str, str]:
    raw = f'hours."{field}"'
    v = strip_white_space(raw)
    ok = _DAY_OK.format(v=v)
    parts = [f"CAST(regexp_extract({v}, '(\\d+):(\\d+)-(\\d+):(\\d+)', {i}) AS INTEGER)" for i in range(1, 5)]
    valid = f"({ok} AND {parts[0]} <= 23 AND {parts[2]} <= 23 AND {parts[1]} <= 59 AND {parts[3]} <= 59)"
    o = f"({parts[0]} * 60 + {parts[1]})"
    c = f"({parts[2]} * 60 + {parts[3]})"
    listed = f"CASE WHEN {raw} IS NOT NULL THEN 1 ELSE 0 END"
    equal = f"CASE WHEN {raw} IS NOT NULL AND coalesce({valid}, false) AND {o} = {c} THEN 1 ELSE 0 END"
    bad = f"CASE WHEN {raw} IS NOT NULL AND NOT coalesce({valid}, false) THEN 1 ELSE 0 END"
    minutes = (f"CASE WHEN {raw} IS NULL OR NOT coalesce({valid}, false) THEN 0 WHEN {c} > {o} THEN {c} - {o} "
               f"WHEN {c} < {o} THEN {c} + 1440 - {o} ELSE 0 END")
    return listed, equal, bad, minutes


_DAYS = [_day_sql(f) for f in _E.HOURS_FIELDS]

WEEKLY_OPEN_HOURS_SQL = f"""
SELECT business_id,
       CAST({" + ".join(d[0] for d in _DAYS)} AS INTEGER) AS days_listed,
       CAST({" + ".join(d[1] for d in _DAYS)} AS INTEGER) AS days_equal,
       CAST({" + ".join(d[2] for d in _DAYS)} AS INTEGER) AS days_unparseable,
       CAST({" + ".join(d[3] for d in _DAYS)} AS BIGINT) AS open_minutes
FROM ({_B})
"""

BUSINESS_ATTRIBUTE_PAIRS_SQL = f"""
SELECT business_id, attribute, value, clean,
       CASE WHEN clean = 'True' THEN true WHEN clean = 'False' THEN false END AS flag
FROM (
  SELECT business_id, attribute, value,
         regexp_replace(regexp_replace({strip_white_space('value')}, '^u?''', ''), '''$', '') AS clean
  FROM ({" UNION ALL ".join(
      f"SELECT business_id, '{a}' AS attribute, attributes.\"{a}\" AS value FROM ({_B})" for a in _E.ATTRIBUTE_FIELDS)})
  WHERE value IS NOT NULL
)
"""

_NB = f"SELECT business_id, {_LABELS} AS labels FROM ({_B})"

CATEGORY_PAIRS_SQL = f"""
WITH nb AS (SELECT * FROM ({_NB}) WHERE len(labels) > 0),
one AS (SELECT business_id, unnest(labels) AS l FROM nb),
cnt AS (SELECT l, count(*) AS n FROM one GROUP BY 1),
pairs AS (SELECT a.l AS label_a, c.l AS label_b, count(*) AS businesses
          FROM one a JOIN one c USING (business_id) WHERE a.l < c.l GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT label_a, label_b, businesses, businesses * (SELECT count(*) FROM nb) / (ca.n * cb.n) AS lift
FROM pairs JOIN cnt ca ON ca.l = label_a JOIN cnt cb ON cb.l = label_b
"""
