"""Routing, line classification, landing and refresh on built landing tables."""

import datetime as dt
import json

from reviewlake.plans import ingest as I
from reviewlake.plans import warehouse as W
from tests.builders import write_tables

UTC = dt.timezone.utc


def event(gen, name, day, bucket="landing"):
    t = dt.datetime(2024, 1, day, tzinfo=UTC)
    return dict(generation=gen, bucket=bucket, name=name, size=1, content_type="application/json",
                time_created=t, updated=t)


def test_routing_by_keyword_and_by_name(spark):
    names = ["export_review.json", "export_checkin_opti.json", "export_checkin.json", "export_business_2.json",
             "USER.json", "user_review.json", "multiple.json", "photos.json"]
    d = write_tables({"landed_files": [event(i, "json_file/" + n, 1) for i, n in enumerate(names)]})
    got = {r.base: (r.by_keyword, r.by_name, r.in_landing) for r in I.route_landed_files(spark, d).collect()}
    assert got == {
        "export_review.json": ("review", "review", True),
        "export_checkin_opti.json": ("checkin", "checkin", True),
        "export_checkin.json": ("checkin", "checkin", True),
        "export_business_2.json": ("business", None, True),
        "USER.json": ("user", None, True),
        "user_review.json": ("review", None, True),
        "multiple.json": ("tip", None, True),
        "photos.json": (None, None, True),
    }


# Made-up landed lines: valid records, arrays, blanks and several malformed forms.
LINES = [
    '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "useful": "7", "funny": 1.5, "cool": 2, "text": "ok", "date": "2020-01-01"}',
    '[{"review_id": "r2", "user_id": "u2", "business_id": "b2"}, {"review_id": 5, "user_id": "u3", "business_id": "b3"}]',
    "",
    "   ",
    "{}",
    "[]",
    "not json",
    '{"review_id": "r3"',
    '﻿{"review_id": "r4"}',
    '{"review_id": "r5"} trailing',
    "[1, 2]",
    "123",
]


def landing_tables():
    return write_tables({
        "landed_files": [event(1, "json_file/export_review.json", 1), event(1, "json_file/export_review.json", 1)],
        "file_lines": [dict(generation=1, line_no=i + 1, line=line) for i, line in enumerate(LINES)],
    })


def test_audit_counts_blank_malformed_and_records(spark):
    d = landing_tables()
    (row,) = I.ingest_audit(spark, d).collect()
    assert (row.entity, row.lines_read, row.lines_blank, row.lines_malformed, row.records) == ("review", 12, 2, 6, 4)
    bad = sorted(r.line_no for r in I.malformed_line_quarantine(spark, d).collect())
    assert bad == [7, 8, 9, 10, 11, 12]


def test_parse_landed_reviews_types_fields_strictly(spark):
    got = {(r.line_no, r.item): r for r in I.parse_landed_reviews(spark, landing_tables()).collect()}
    assert sorted(got) == [(1, 0), (2, 0), (2, 1), (5, 0)]
    r1 = got[(1, 0)]
    assert (r1.stars, r1.useful, r1.funny, r1.cool, r1.text) == (4.0, 7, None, 2, "ok")
    assert got[(2, 1)].review_id is None and got[(2, 1)].user_id == "u3"
    assert got[(5, 0)].review_id is None


def test_landing_skips_known_names_and_reruns_land_nothing(spark, tmp_path):
    d = write_tables({
        "landed_files": [event(1, "json_file/a_review.json", 1), event(2, "json_file/a_review.json", 2),
                         event(3, "json_file/tip.json", 3), event(4, "json_file/notes.txt", 4)],
        "file_lines": [dict(generation=g, line_no=1, line="{}") for g in (1, 2, 4)],
    })
    events = spark.read.parquet(f"{d}/landed_files.parquet")
    lines = spark.read.parquet(f"{d}/file_lines.parquet")
    bronze = str(tmp_path / "bronze")
    first = {r.generation: r.status for r in I.land_files(spark, events, lines, bronze, str(tmp_path / "r1")).collect()}
    assert first == {1: "landed", 2: "skipped", 3: "landed"}
    again = {r.generation: r.status for r in I.land_files(spark, events, lines, bronze, str(tmp_path / "r2")).collect()}
    assert again == {1: "skipped", 2: "skipped", 3: "skipped"}
    assert spark.read.parquet(bronze).count() == 1


def review_line(rid, stars, text):
    return json.dumps(dict(review_id=rid, user_id="u", business_id="b", stars=stars, useful=1, funny=1, cool=1,
                           text=text, date="2021-05-05"))


def test_incremental_merge_later_files_win(spark, tmp_path):
    d = write_tables({
        "landed_files": [event(10, "json_file/export_review_1.json", 1), event(20, "json_file/export_review_2.json", 2)],
        "file_lines": [
            dict(generation=10, line_no=1, line=review_line("r1", 1, "old")),
            dict(generation=10, line_no=2, line=review_line("r2", 2, "keep")),
            dict(generation=20, line_no=1, line=review_line("r1", 3, "first edit")),
            dict(generation=20, line_no=2, line=review_line("r1", 5, "second edit")),
        ],
    })
    events = spark.read.parquet(f"{d}/landed_files.parquet")
    lines = spark.read.parquet(f"{d}/file_lines.parquet")
    out = I.merge_review_files(spark, events, lines, str(tmp_path / "merged"), "00001")
    got = {r.review_id: (r.stars, r.text, r.source_generation) for r in out.collect()}
    assert got == {"r1": (5.0, "second edit", 20), "r2": (2.0, "keep", 10)}
    again = I.merge_review_files(spark, events, lines, str(tmp_path / "merged"), "00002")
    assert {r.review_id: (r.stars, r.text, r.source_generation) for r in again.collect()} == got


def test_folder_refresh_reports_and_loads_latest(spark):
    biz = json.dumps(dict(business_id="b1", name="N", address="A", city="C", state="PA", is_open=1))
    d = write_tables({
        "landed_files": [event(1, "json_file/export_review.json", 1), event(2, "json_file/export_review.json", 5),
                         event(3, "json_file/photos.json", 2), event(4, "json_file/export_business.json", 3),
                         event(5, "json_file/sub/export_tip.json", 3)],
        "file_lines": [dict(generation=1, line_no=1, line=review_line("r1", 1, "a")),
                       dict(generation=2, line_no=1, line=review_line("r2", 2, "b")),
                       dict(generation=2, line_no=2, line=review_line("r3", 2, "c")),
                       dict(generation=4, line_no=1, line=biz)],
    })
    got = {r.name: (r.generation, r.entity, r.status, r.gold_rows) for r in I.folder_refresh(spark, d).collect()}
    assert got == {
        "json_file/export_review.json": (2, "review", "loaded", 2),
        "json_file/photos.json": (3, None, "skipped", 0),
        "json_file/export_business.json": (4, "business", "loaded", 1),
    }


def test_folder_refresh_goes_on_past_a_bad_file(spark):
    d = write_tables({
        "landed_files": [event(1, "json_file/export_review.json", 1), event(2, "json_file/export_tip.json", 2)],
        "file_lines": [dict(generation=1, line_no=1, line=review_line("r1", 1, "a")),
                       dict(generation=2, line_no=1, line='{"user_id": "u"}')],
    })
    assert {r.entity: (r.status, r.gold_rows) for r in I.folder_refresh(spark, d).collect()} == {"review": ("loaded", 1), "tip": ("failed", 0)}


def test_json_scan_infers_nested_fields(spark):
    record = dict(business_id="b1", name="N", address="A", city="C", state="PA", is_open=1, stars=4, attributes={"WiFi": "free"}, hours={"Monday": "9:0-17:0"})
    d = write_tables({
        "landed_files": [event(1, "json_file/export_business.json", 1), event(2, "json_file/export_business.json", 2)],
        "file_lines": [dict(generation=2, line_no=1, line=json.dumps(record)), dict(generation=2, line_no=2, line="{broken"),
                       dict(generation=2, line_no=3, line=json.dumps([record | dict(business_id="b2", stars="4.5", attributes=None)])),
                       dict(generation=1, line_no=1, line=json.dumps(record | dict(business_id="old")))],
    })
    got = {r.business_id: (r.stars, r.is_open, r.attributes and r.attributes.WiFi, r.hours.Monday) for r in I.business_json_scan(spark, d).collect()}
    assert got == {"b1": (4.0, True, "free", "9:0-17:0"), "b2": (4.5, True, None, "9:0-17:0")}


def test_rebuild_reads_stored_versions_and_goes_on_past_a_bad_file(spark):
    d = write_tables({
        "landed_files": [event(1, "json_file/export_review.json", 1), event(2, "json_file/export_review.json", 5),
                         event(3, "json_file/export_tip.json", 2), event(4, "json_file/photos.json", 2)],
        "file_lines": [dict(generation=1, line_no=1, line=review_line("r1", 1, "a")),
                       dict(generation=2, line_no=1, line=review_line("r2", 2, "b")),
                       dict(generation=2, line_no=2, line=review_line("r3", 2, "c")),
                       dict(generation=3, line_no=1, line='{"user_id": "u"}')],
    })
    got = {tuple(r) for r in I.lake_rebuild_from_bronze(spark, d).collect()}
    assert got == {("review", "json_file/export_review.json", 1, "loaded", 1),
                   ("tip", "json_file/export_tip.json", 3, "failed", 0)}


def test_schema_drift_compares_with_the_closest_earlier_file(spark):
    """Made-up tips whose fields change their type, vanish and come back."""
    rows = [(1, '{"a": 1, "b": {"c": true, "d": null}, "e": [1]}'), (1, '{"a": 2.5, "b": {"c": false}}'),
            (2, '{"a": "x"}'), (3, '{"a": 7, "b": {"c": true}}'), (3, "not json"), (4, '{"z": 1}')]
    d = write_tables({
        "landed_files": [event(1, "json_file/tip_1.json", 1), event(2, "json_file/tip_2.json", 2),
                         event(3, "json_file/tip_3.json", 3), event(4, "json_file/photos.json", 4)],
        "file_lines": [dict(generation=g, line_no=i, line=line) for i, (g, line) in enumerate(rows)],
    })
    got = {(r.generation, r.path, r.type, r.filled, r.change) for r in I.landed_schema_drift(spark, d).collect()}
    assert got == {
        (1, "a", "double", 2, "new"), (1, "b", "struct", 2, "new"), (1, "b.c", "boolean", 2, "new"), (1, "e", "array", 1, "new"),
        (2, "a", "string", 1, "retyped"),
        (3, "a", "bigint", 1, "retyped"), (3, "b", "struct", 1, "same"), (3, "b.c", "boolean", 1, "same"),
    }


def test_reviews_of_one_business_in_a_range(spark):
    """Made-up reviews: two businesses tie, and ids differ by case."""
    rows = [("r1", "b", "2019-05-01 00:00:00"), ("r2", "B", "2019-06-01 00:00:00"), ("r3", "b", "2020-01-01 00:00:00"), ("r4", "B", None)]
    d = write_tables({"reviews": [dict(review_id=r, user_id="u", business_id=b, stars=1.0, useful=0, funny=0, cool=0, text="t", date=t)
                                  for r, b, t in rows]})
    ids = lambda **k: sorted(r.review_id for r in W.gold_review_range_by_business(spark, d, **k).collect())
    assert ids() == ["r2"]
    assert ids(business_id="b") == ["r1"]
    assert ids(business_id="b", end="2020-01-01T02:00:00+01:00") == ["r1", "r3"]
    assert ids(business_id="none") == []
