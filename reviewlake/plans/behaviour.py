"""How reviewing moves: between states, among friends, and from month to month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.plans import entities as E
from reviewlake.plans.entities import cleaned
from reviewlake.plans.graphs import FRIEND_EDGES_SQL, unpack_friend_edges
from reviewlake.sources.files import table


def visitor_flows(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews from each home state to each visited state.

    A user's home is the state with most of their reviews, the smallest by
    name on a tie.  Reviews are counted per user and business before the join
    and per user and state after it, so a hot user is a few rows from there on.
    """
    per_business = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c"))
    states = businesses.select("business_id", F.col("state_partition").alias("visited_state"))
    per_state = per_business.join(states, "business_id").groupBy("user_id", "visited_state").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    most = F.min(F.struct(-F.col("n"), F.col("visited_state").alias("state"))).over(Window.partitionBy("user_id"))
    return per_state.withColumn("home_state", most["state"]).groupBy("home_state", "visited_state").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("reviews"), F.try_divide(F.sum("s"), F.sum("c")).alias("stars_avg"))


def state_visitor_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which states reviewers come from and which they visit."""
    return visitor_flows(cleaned(spark, tables_dir, "review"), cleaned(spark, tables_dir, "business"))


def review_surges(reviews: DataFrame, min_reviews: int = 5, factor: float = 3) -> DataFrame:
    """Months in which a business gets ``factor`` times its usual number of reviews.

    Usual is the monthly mean of the twelve months before; a business is judged
    from a year after its first review.  Windows run over monthly counts, of
    which a business has as many as there are months.
    """
    monthly = reviews.where("date is not null").groupBy("business_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("s"), F.count("stars").alias("c"))
    number = F.year("month") * 12 + F.month("month")
    of_business = Window.partitionBy("business_id").orderBy("number")
    before = of_business.rangeBetween(-12, -1)
    judged = monthly.withColumn("number", number).select(
        "business_id", "month", "reviews", "number",
        F.coalesce(F.sum("reviews").over(before), F.lit(0)).alias("prior_reviews"),
        F.try_divide("s", "c").alias("stars_avg"),
        F.try_divide(F.sum("s").over(before), F.sum("c").over(before)).alias("stars_prior"),
        F.first("number").over(of_business).alias("first_number"))
    surge = (F.col("reviews") >= min_reviews) & (12 * F.col("reviews") >= factor * F.col("prior_reviews"))
    return judged.where(surge & (F.col("number") - F.col("first_number") >= 12)).select(
        "business_id", "month", "reviews", "prior_reviews", "stars_avg", "stars_prior")


def business_review_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sudden rises in a business's reviews, as in review bombing or bought praise."""
    return review_surges(cleaned(spark, tables_dir, "review"))


def led_by_friends(reviews: DataFrame, friendships: DataFrame) -> DataFrame:
    """Reviews of businesses that a friend of the reviewer had reviewed earlier.

    ``friendships`` has ``user_id`` and ``friend_id``, from either side.  Each
    friendship is followed from the friend who reviewed fewer businesses, and
    looked up on the other side, so a user with thousands of friends is never
    paired with all the businesses that they reviewed.
    """
    dated = reviews.where("date is not null").select("review_id", "user_id", "business_id", "date").checkpoint()
    visits = dated.select("user_id", "business_id").distinct()
    visited = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = friendships.select(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")).distinct()
    pairs = pairs.join(visited.toDF("a", "n_a"), "a").join(visited.toDF("b", "n_b"), "b")
    fewer = F.col("n_a") <= F.col("n_b")
    pairs = pairs.select(F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("user_id"),
                         F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("friend_id"))
    shared = pairs.join(visits, "user_id").join(visits.withColumnRenamed("user_id", "friend_id"), ["friend_id", "business_id"])
    shared = shared.select("user_id", "friend_id", "business_id").checkpoint()
    shared = shared.union(shared.select("friend_id", "user_id", "business_id"))
    earlier = dated.select(F.col("user_id").alias("friend_id"), "business_id", F.col("date").alias("friend_date"))
    met = dated.join(shared, ["user_id", "business_id"]).join(earlier, ["friend_id", "business_id"]).where("friend_date < date")
    per_friend = met.groupBy("review_id", "user_id", "business_id", "date", "friend_id").agg(F.max("friend_date").alias("latest"))
    return per_friend.groupBy("review_id", "user_id", "business_id", "date").agg(
        F.count(F.lit(1)).alias("friends_before"), F.max("latest").alias("last_friend_date"))


def friend_led_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visits spread among friends: reviews that follow a friend's review."""
    reviews = cleaned(spark, tables_dir, "review")
    session.ensure_checkpoint_dir(spark)
    return led_by_friends(reviews, unpack_friend_edges(table(spark, tables_dir, "users")))


def monthly_state_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Dated reviews per state and month, counted per business before the join."""
    per_business = reviews.groupBy("business_id", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    states = businesses.select("business_id", F.col("state_partition").alias("state"))
    return per_business.join(states, "business_id").groupBy("state", "month").agg(F.sum("n").alias("reviews"))


def forecast_reviews(reviews: DataFrame, businesses: DataFrame, start: date) -> DataFrame:
    """Each state's monthly reviews in the year from ``start``, with a forecast.

    The forecast is the state's monthly mean over the year before, times the
    share that the calendar month had in all states over three years.  Single
    states have too few reviews in a month to show a season of their own.
    """
    first = F.lit(start)
    monthly = monthly_state_reviews(reviews.where(F.col("date") < F.add_months(first, 12)), businesses).checkpoint()
    past = monthly.where(F.col("month") < first)
    level = past.groupBy("state").agg(
        F.coalesce(F.sum(F.when(F.col("month") >= F.add_months(first, -12), F.col("reviews"))), F.lit(0)).alias("last_year"))
    season = past.where(F.col("month") >= F.add_months(first, -36)).groupBy(F.month("month").alias("of_year")).agg(F.sum("reviews").alias("n"))
    season = season.select("of_year", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))  # twelve rows
    ahead = level.withColumn("month", F.explode(F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month"))))
    ahead = ahead.withColumn("of_year", F.month("month")).join(F.broadcast(season), "of_year", "left").join(monthly, ["state", "month"], "left")
    return ahead.select("state", "month", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                        (F.col("last_year") * F.coalesce("share", F.lit(0.0))).alias("forecast"))


def state_review_forecast(spark: SparkSession, tables_dir: str, start: date = date(2021, 1, 1)) -> DataFrame:
    """Reviews that each state can expect per month, beside those that came."""
    reviews, businesses = cleaned(spark, tables_dir, "review"), cleaned(spark, tables_dir, "business")
    session.ensure_checkpoint_dir(spark)
    return forecast_reviews(reviews, businesses, start)


# ------------------------------------------------------- reference SQL

STATE_VISITOR_FLOWS_SQL = f"""
WITH r AS (
  SELECT r.user_id, r.stars, b.state_partition AS state FROM ({E.CLEAN_REVIEWS_SQL}) r JOIN ({E.CLEAN_BUSINESSES_SQL}) b USING (business_id)
), home AS (
  SELECT user_id, state AS home_state FROM r GROUP BY user_id, state
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state) = 1
)
SELECT home_state, state AS visited_state, count(DISTINCT user_id) AS users, count(*) AS reviews, avg(stars) AS stars_avg
FROM r JOIN home USING (user_id) GROUP BY 1, 2
"""

BUSINESS_REVIEW_SURGES_SQL = f"""
WITH r AS (
  SELECT business_id, stars, CAST(date_trunc('month', date) AS DATE) AS month FROM ({E.CLEAN_REVIEWS_SQL}) WHERE date IS NOT NULL
), m AS (
  SELECT business_id, month, count(*) AS reviews, avg(stars) AS stars_avg FROM r GROUP BY ALL HAVING count(*) >= 5
)
SELECT m.business_id, m.month, m.reviews, count(p.month) AS prior_reviews, m.stars_avg, avg(p.stars) AS stars_prior
FROM m LEFT JOIN r p ON p.business_id = m.business_id AND p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH
WHERE (SELECT min(f.month) FROM r f WHERE f.business_id = m.business_id) <= m.month - INTERVAL 12 MONTH
GROUP BY ALL HAVING 12 * m.reviews >= 3 * count(p.month)
"""

FRIEND_LED_REVIEWS_SQL = f"""
WITH r AS (SELECT * FROM ({E.CLEAN_REVIEWS_SQL}) WHERE date IS NOT NULL),
e AS (SELECT user_id, friend_id FROM ({FRIEND_EDGES_SQL})),
f AS (SELECT * FROM e UNION SELECT friend_id, user_id FROM e)
SELECT r.review_id, r.user_id, r.business_id, r.date, count(DISTINCT o.user_id) AS friends_before, max(o.date) AS last_friend_date
FROM r JOIN f ON f.user_id = r.user_id JOIN r o ON o.user_id = f.friend_id AND o.business_id = r.business_id AND o.date < r.date
GROUP BY ALL
"""
