"""Cleaning rules of the five entities on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import entities as E
from reviewlake.plans import warehouse as W
from tests.builders import write_tables

T = dt.datetime


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_review_silver_edge_rows(spark):
    d = write_tables({"reviews": [
        dict(review_id="r1", user_id="u1", business_id="b1", stars=5.0, useful=1, funny=2, cool=3,
             date="2020-01-02 03:04:05", text="é😀 "),
        dict(review_id="r1", user_id="u1", business_id="b1", stars=4.0, useful=1, funny=2, cool=3,
             date="2020-01-02 03:04:05", text="é😀 "),
        dict(review_id="r2", user_id="u1", business_id="b2", useful=1, cool=0, date="soon"),
        dict(review_id="r3", user_id="u2", business_id="b9", useful=0, funny=0, cool=0,
             date="2019-12-31T23:30:00-02:00", text=""),
        dict(review_id="r4", business_id="b1", date="2021-01-01"),
    ]})
    got = rows_by(E.review_silver(spark, d), "review_id")
    assert set(got) == {"r1", "r2", "r3"}
    assert (got["r1"].stars, got["r1"].text_length, got["r1"].engagement, got["r1"].year_partition) == (4.0, 3, 6, 2020)
    assert (got["r2"].stars, got["r2"].text_length, got["r2"].engagement, got["r2"].year_partition) == (None, None, None, None)
    assert (got["r3"].text_length, got["r3"].engagement, got["r3"].year_partition) == (0, 0, 2020)
    assert got["r3"].date == T(2020, 1, 1, 1, 30)


def test_review_survivor_does_not_depend_on_partitioning(spark):
    rows = [dict(review_id="r", user_id="u", business_id="b", stars=float(s), useful=s, funny=None, cool=1,
                 date="2020-01-01", text=t) for s in range(1, 6) for t in ["x", None, "a"]]
    d = write_tables({"reviews": rows})
    raw = spark.read.parquet(f"{d}/reviews.parquet")
    one = E.clean_reviews(raw.repartition(1)).collect()
    many = E.clean_reviews(raw.repartition(7)).collect()
    assert one == many and len(one) == 1
    assert (one[0].stars, one[0].text) == (1.0, "a")


def test_user_silver_counts_lists_literally(spark):
    d = write_tables({"users": [
        dict(user_id="u1", name="A", member_since="2015-06-01 00:00:00", friends="u2, u3", elite="2018,2019,",
             useful=1, funny=1, cool=1, fans=9),
        dict(user_id="u2", name="B", member_since="2016-02-03", friends="None", elite="", useful=0, funny=0, cool=0),
        dict(user_id="u3", name="C"),
        dict(user_id="u4"),
    ]})
    out = E.user_silver(spark, d)
    assert "friends" not in out.columns and "fans" not in out.columns
    got = rows_by(out, "user_id")
    assert set(got) == {"u1", "u2", "u3"}
    assert (got["u1"].nb_friends, got["u1"].elite_count, got["u1"].engagement, got["u1"].year_partition) == (2, 3, 3, 2015)
    assert (got["u2"].nb_friends, got["u2"].elite_count, got["u2"].engagement, got["u2"].year_partition) == (1, 1, 0, 2016)
    assert (got["u3"].nb_friends, got["u3"].elite_count, got["u3"].engagement, got["u3"].year_partition) == (-1, -1, None, None)


def test_tip_silver_collapses_spellings_of_one_instant(spark):
    d = write_tables({"tips": [
        dict(user_id="u1", business_id="b1", text="go", date="2020-01-02", compliment_count=0),
        dict(user_id="u1", business_id="b1", text="go", date="2020-01-02 00:00:00", compliment_count=0),
        dict(user_id="u1", business_id="b1", text="go", date="2020-01-02", compliment_count=1),
        dict(user_id="u2", business_id="b1", text="", date="x", compliment_count=0),
        dict(user_id="u2", business_id="b1", text="", date="y", compliment_count=0),
        dict(user_id="u3", business_id="b1", date="2020-01-02"),
    ]})
    got = sorted((r.user_id, r.compliment_count, r.year) for r in E.tip_silver(spark, d).collect())
    assert got == [("u1", 0, 2020), ("u1", 1, 2020), ("u2", 0, None)]


def test_business_silver_empty_state_reads_back_null(spark):
    d = write_tables({"businesses": [
        dict(business_id="b1", name="Alder", address="1 Elm", city="Ash", state="PA", is_open=1, review_count=3,
             stars=4.5, attributes={"WiFi": "free"}, hours={"Monday": "8-17", "Friday": "8-22"}),
        dict(business_id="b1", name=None, address="0 Elm", city="Ash", state="PA", is_open=0),
        dict(business_id="b2", name="Birch", address="", city="Oak", state="NJ", is_open=0, stars=3.0),
        dict(business_id="b3", name="Cedar", address="3 Elm", city="Oak", state="", is_open=2),
        dict(business_id="b4", name="Dogwood", address="4 Elm", state="PA"),
    ]})
    got = rows_by(E.business_silver(spark, d), "business_id")
    assert set(got) == {"b1", "b2", "b3"}
    assert got["b1"].is_open is True and got["b1"].name == "Alder"
    assert got["b1"].hours["Monday"] == "8-17" and got["b1"].hours["Friday"] == "8-22"
    assert got["b2"].is_open is False and got["b2"].address == ""
    assert got["b3"].is_open is True and got["b3"].state is None and got["b3"].state_partition == ""


def test_checkin_flatten_strips_tokens_and_counts_lines(spark, tmp_path):
    # Made-up packed check-in lines with blank tokens, tabs and an empty id.
    d = write_tables({"checkins": [
        dict(business_id="b1", date="2019-12-31 23:59:59, 2020-01-01 00:00:00,,\t2020-01-01 00:00:00 "),
        dict(business_id="b2", date="2020-01-02"),
        dict(business_id="b3", date=" , "),
        dict(business_id="b4", date=""),
        dict(business_id="", date="2020-01-01 00:00:00"),
    ]})
    raw = spark.read.parquet(f"{d}/checkins.parquet")
    res = E.checkin_flatten_job(raw, str(tmp_path / "flat"), fraction=1.0)
    rows = sorted((r.business_id, r.timestamp) for r in res.rows.collect())
    assert rows == [("b1", "2019-12-31 23:59:59"), ("b1", "2020-01-01 00:00:00"), ("b1", "2020-01-01 00:00:00"),
                    ("b2", "2020-01-02")]
    assert (res.lines_read, res.lines_sampled, res.lines_kept) == (5, 5, 3)
    typed = E.type_checkins(res.rows).collect()
    years = sorted((r.business_id, r.year_partition) for r in typed if r.business_id == "b1")
    assert years == [("b1", 2019), ("b1", 2020), ("b1", 2020)]
    assert [r.timestamp for r in typed if r.business_id == "b2"] == [None]


def test_checkin_sampling_keeps_lines_whole_and_repeatably(spark, tmp_path):
    rows = [dict(business_id=f"b{i}", date="2020-01-01 00:00:00, 2020-01-02 00:00:00") for i in range(400)]
    raw = spark.read.parquet(f"{write_tables({'checkins': rows})}/checkins.parquet")
    a = E.checkin_flatten_job(raw, str(tmp_path / "a"), fraction=0.25).rows
    b = E.checkin_flatten_job(raw, str(tmp_path / "b"), fraction=0.25).rows
    per = a.groupBy("business_id").count().collect()
    assert all(r["count"] == 2 for r in per)
    assert 60 <= len(per) <= 140
    assert sorted(a.collect()) == sorted(b.collect())


def test_missing_required_column_fails_before_write(spark):
    raw = spark.createDataFrame([("x",)], "review_id string")
    with pytest.raises(E.MissingColumnError):
        E.clean_reviews(raw)


def test_gold_load_validates_before_replacing(spark):
    d = write_tables({"users": [dict(user_id="u1", name="A", friends="a,b", elite="")]})
    lake = W.new_lake(spark, "gold-validate-test")
    W.refresh_entity(spark.read.parquet(f"{d}/users.parquet"), "user", lake)
    bad = spark.createDataFrame([("u9", "Z", None, 1)], "user_id string, name string, nb_friends int, elite_count int")
    with pytest.raises(W.GoldValidationError):
        W.load_gold(bad, lake.database, "user")
    assert [r.user_id for r in spark.table(lake.gold_table("user")).collect()] == ["u1"]


def test_range_read_prunes_year_partitions(spark):
    d = write_tables({"reviews": [
        dict(review_id=f"r{y}", user_id="u", business_id="b", date=f"{y}-06-01") for y in range(2015, 2022)
    ]})
    lake = W.new_lake(spark, "range-test")
    W.refresh_entity(spark.read.parquet(f"{d}/reviews.parquet"), "review", lake)
    df = W.read_range(spark, lake.database, "review", "2018-03-01 00:00:00", "2020-01-01 00:00:00")
    assert sorted(r.review_id for r in df.collect()) == ["r2018", "r2019"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "year_partition" in plan
    assert "2018" in plan and "2019" in plan


def test_silver_plans_stay_in_the_jvm(spark):
    d = write_tables({"checkin_events": [dict(business_id="b", timestamp="2020-01-01 00:00:00")],
                      "reviews": [dict(review_id="r", user_id="u", business_id="b")]})
    typed = E.type_checkins(spark.read.parquet(f"{d}/checkin_events.parquet"))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    clean = E.clean_reviews(spark.read.parquet(f"{d}/reviews.parquet"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_json_reader_path_drops_corrupt_lines_and_matches_structs_by_name(spark, tmp_path):
    # Made-up export lines: one malformed, one missing a required field, sparse nested objects.
    lines = [
        '{"business_id":"b1","name":"Alder","address":"1 Elm","city":"Ash","state":"PA","is_open":1,'
        '"attributes":{"WiFi":"free"},"hours":{"Monday":"8-17","Friday":"8-22"}}',
        '{"business_id":"b2","name":"Birch","address":"","city":"Oak","state":"NJ","is_open":0,'
        '"attributes":{"HasTV":"True"}}',
        '{"business_id":"b5","name":',
        '{"business_id":"b6","address":"x","city":"y","state":"PA"}',
    ]
    path = tmp_path / "business.json"
    path.write_text("\n".join(lines) + "\n")
    from reviewlake.sources.files import json_scan

    raw = json_scan(spark, str(path))
    assert "_corrupt_record" in raw.columns
    got = {r.business_id: r for r in E.clean_businesses(raw).collect()}
    assert set(got) == {"b1", "b2"}
    assert got["b1"].hours["Monday"] == "8-17" and got["b1"].hours["Friday"] == "8-22"
    assert got["b1"].attributes["WiFi"] == "free" and got["b1"].attributes["HasTV"] is None
    assert got["b2"].attributes["HasTV"] == "True" and got["b2"].hours is None
    lake = W.new_lake(spark, "json-gold-test")
    gold = W.refresh_entity(raw, "business", lake)
    assert [f.name for f in gold.schema["attributes"].dataType.fields] == E.ATTRIBUTE_FIELDS
    assert gold.count() == 2


def test_bad_values_give_null_with_ansi_on_and_off(spark):
    d = write_tables({"reviews": [
        dict(review_id="r1", user_id="u", business_id="b", useful=9223372036854775807, funny=1, cool=0,
             date="31/12/2019", text="x"),
        dict(review_id="r2", user_id="u", business_id="b", useful=1, funny=1, cool=1, date="2020-02-30", text="y"),
    ]})
    results = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(tuple(r) for r in E.review_silver(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]
    by_id = {r[0]: r for r in results[0]}
    assert by_id["r1"][10] is None and by_id["r1"][8] is None
    assert by_id["r2"][8] is None and by_id["r2"][10] == 3


def test_silver_partition_layout_accounts_for_every_row(spark):
    from tests.conftest import tables

    d = tables("sf0.01")
    layout = E.silver_partition_layout(spark, d).collect()
    per_entity = {}
    for r in layout:
        assert r.files >= 1 and r.bytes > 0
        per_entity[r.entity] = per_entity.get(r.entity, 0) + r.rows
    assert per_entity["review"] == E.cleaned(spark, d, "review").count()
    assert per_entity["checkin"] == E.cleaned(spark, d, "checkin").count()
    assert any(r.entity == "review" and r.partition_value is None for r in layout)
