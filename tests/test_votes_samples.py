"""Votes for hot businesses and samples of ratings, on rows made up for these tests."""
from reviewlake.plans.analytics import review_sample_by_stars
from tests.builders import write_tables


def test_texts_of_one_rating_stay_apart(spark):
    row = dict(user_id="u", business_id="b", text="t", date="2020-01-01")
    folder = write_tables({"reviews": [dict(row, review_id=f"r{i}", stars=float(i % 5 + 1)) for i in range(50)]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many texts
    try:
        sample = review_sample_by_stars(spark, folder)
        assert "SortMergeJoin" not in sample._jdf.queryExecution().toString() and sample.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
