"""Reviews by area and live ratings, on small rows made up for these tests."""

from pyspark.sql import functions as F

from reviewlake.plans import areas
from reviewlake.streaming.ratings import ratings_stream
from tests.builders import write_table_file


def test_only_files_that_touch_the_rectangle_are_read(spark, tmp_path):
    places = [(f"b{i}", float(i // 20), float(i % 20)) for i in range(400)] + [("none", None, 3.0)]
    businesses = spark.createDataFrame(places, "business_id string, latitude double, longitude double")
    reviews = spark.createDataFrame([(f"r{i}", f"b{i % 401}") for i in range(1200)] + [("rn", "none")], "review_id string, business_id string")
    for c, t in (("stars", "double"), ("date", "timestamp"), ("text", "string")):
        reviews = reviews.selectExpr("*", f"cast(null as {t}) {c}")
    folder = str(tmp_path / "areas")
    areas.store_by_area(reviews, businesses, folder, files=16)
    found = areas.read_area(spark, folder, 2.0, 4.0, 3.0, 5.0)
    read = spark.read.parquet(*found.inputFiles()).groupBy("_metadata.file_path").agg(*(
        F.expr(f"{f}({c})").alias(f"{f}_{c}") for f in ("min", "max") for c in ("latitude", "longitude")))
    outside = "min_latitude > 4 or max_latitude < 2 or min_longitude > 5 or max_longitude < 3"
    assert read.where(outside).isEmpty() and len(found.inputFiles()) < 8  # of 16
    inside = {b for b, south, west in places if south is not None and 2 <= south <= 4 and 3 <= west <= 5}
    assert {r.review_id for r in found.collect()} == {f"r{i}" for i in range(1200) if f"b{i % 401}" in inside}
    assert areas.read_area(spark, folder, 40.0, 50.0, 0.0, 1.0).isEmpty()


def test_ratings_follow_corrections_over_restarts(spark, tmp_path):
    source, out, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    source.mkdir()
    row = lambda i, b, stars, day: dict(review_id=i, business_id=b, stars=stars, date=f"2020-01-{day:02} 00:00:00")
    batches = [
        [row("r1", "b1", 5.0, 9), row("r2", "b1", 1.0, 2), row("r2", "b1", 2.0, 3), row(None, "b1", 1.0, 30), row("r3", None, 1.0, 1)],
        [row("r1", "b2", None, 4), row("r2", "b1", 2.0, 3)],
        [row("r3", "b3", 3.0, 1), row("r2", "b3", 4.0, 8), row("r2", "b2", 4.0, 7)],
    ]
    expected = [
        {("b1", 2, 3.5, 9)},
        {("b1", 1, 2.0, 3), ("b2", 1, None, 4)},
        {("b2", 2, 4.0, 7), ("b3", 1, 3.0, 1)},
    ]
    for i, (rows, wanted) in enumerate(zip(batches, expected)):
        write_table_file("reviews", rows, str(source / f"{i}.parquet"))
        for _ in range(2):  # the second run finds nothing new
            got = ratings_stream(spark, str(source), out, checkpoint)
            assert {(r.business_id, r.reviews, r.stars_avg, r.last_review_at.day) for r in got.collect()} == wanted
    assert not (tmp_path / "checkpoint" / "state").exists()  # reviews are compared as tables, not one by one
