"""Hand-written expectations for cases at the edges of graph, ingest, range and map jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from reviewlake.operators import graph as G
from reviewlake.operators.clean import dedup_by_key
from reviewlake.plans import entities as E
from reviewlake.plans import ingest as I
from reviewlake.plans import similarity as S
from reviewlake.plans import warehouse as W
from reviewlake.sources.files import partitioned_parquet_sink
from tests.builders import write_tables


def test_long_chain_is_one_component(spark):
    names = [f"v{(i * 97) % 300:03d}" for i in range(300)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    vertices = spark.createDataFrame([(n,) for n in [*names, "alone"]], "id string")
    labels = {r.id: r.label for r in G.connected_components(vertices, edges).collect()}
    assert labels == {**dict.fromkeys(names, "v000"), "alone": "alone"}


def test_file_without_a_required_field_leaves_gold_as_it_was(spark):
    lake = W.new_lake(spark, "edge")
    lines = spark.createDataFrame([
        (1, 1, '{"review_id":"r","user_id":"u","business_id":"b","text":"fine"}'), (2, 1, '{"text":"no ids"}'),
        (3, 1, '{"business_id":"b","timestamp":"2020-01-01 00:00:00"}'), (4, 1, '{"business_id":"b"}'),
    ], "generation long, line_no long, line string")
    for entity, good, bad in (("review", 1, 2), ("checkin", 3, 4)):
        assert I.refresh_from_file(spark, lines, good, entity, lake) == 1
        with pytest.raises(E.MissingColumnError):
            I.refresh_from_file(spark, lines, bad, entity, lake)
        assert spark.table(f"`{lake.database}`.`{entity}`").count() == 1


def test_overwrite_mode_of_the_session_survives(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        with W.static_overwrite(spark), W.static_overwrite(spark):
            assert spark.conf.get(key) == "static"
        assert spark.conf.get(key) == "dynamic"
    finally:
        spark.conf.unset(key)


def test_range_bound_with_an_offset_counts_in_utc():
    assert W._year("2020-01-01T00:30:00+02:00") == 2019


def test_neighbours_across_the_antimeridian(spark):
    points = spark.createDataFrame([("a", 10.0, 179.9999, ["x"]), ("b", 10.0, -179.9999, ["x"]), ("c", 10.0, 0.0, ["x"])],
                                   "id string, lat double, lon double, labels array<string>")
    assert {(r.a, r.b) for r in S.nearby_pairs(points, 1.0).collect()} == {("a", "b"), ("b", "a")}


def test_dedup_carries_values_once_and_keeps_structs(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 'b', named_struct('x', 1, 'y', null)), (1, 'a', null), (2, null, named_struct('x', null, 'y', 's')) t(k, text, s)")
    assert sorted(map(tuple, dedup_by_key(df, ["k"]).collect())) == [(1, "b", (1, None)), (2, None, (None, "s"))]
    plan = dedup_by_key(df, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    compared = next(line for line in plan.splitlines() if "min(" in line).split("min(")[1]
    assert len(re.findall(r"(?<!isnull\()text#", compared)) == 1


def test_few_files_for_each_partition(spark, tmp_path):
    df = spark.range(0, 4000, 1, 16).withColumn("year", (F.col("id") % 5).cast("int"))
    partitioned_parquet_sink(df, str(tmp_path / "out"), "year")
    assert len(list((tmp_path / "out").rglob("part-*.parquet"))) <= 10


def test_top_k_sketch_reports_frequent_businesses(spark):
    from reviewlake.plans import analytics as A

    rows = [{"business_id": "hot" if i % 2 else f"b{i}", "timestamp": "2020-01-01 00:00:00"} for i in range(400)]
    d = write_tables({"checkin_events": rows})
    assert [tuple(r) for r in A.approx_checkin_heavy_hitters(spark, d).collect()] == [("hot", 200)]


def test_flatten_run_counts_its_lines(spark):
    rows = [{"business_id": b, "date": d} for b, d in (("a", "2020-01-01 00:00:00"), ("b", " , "), ("c", None), ("", "x"), (None, "x"))]
    counts = E.checkin_flatten_counts(spark, write_tables({"checkins": rows}), fraction=1.0).first()
    assert tuple(counts) == (5, 4, 2)
