"""Versions of business records over landed files, made up for these tests."""

import datetime as dt
import json

from reviewlake.plans.history import apply_business_files, business_history
from tests.builders import write_tables


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def record(i, name="N", **more):
    return json.dumps(dict(business_id=i, name=name, address="A", city="C", state="PA", stars=4, is_open=1) | more)


FILES = {  # generation: (name, day, lines)
    1: ("json_file/export_business.json", 1, [record("b1"), record("b2"), record("b1", "last wins")]),
    2: ("json_file/Business_2.json", 2, [record("b1", "last wins"), record("b2", stars="4"), "not json", record("b3", city=None)]),
    3: ("json_file/sub/business.json", 3, ["[" + record("b1") + "," + record("b3", is_open=0) + "]"]),
    4: ("other/business.json", 3, [record("b9")]),
    5: ("json_file/review.json", 3, [record("b9")]),
    6: ("json_file/export_business.json", 3, [record("b1"), record("B1", stars=None, is_open=2)]),
}
EXPECTED = {
    ("b1", 1, 1, 3, "last wins", 4.0, True), ("b1", 3, 3, None, "N", 4.0, True),
    ("b2", 1, 1, 2, "N", 4.0, True), ("b2", 2, 2, None, "N", None, True),
    ("b3", 3, 3, None, "N", 4.0, False), ("B1", 6, 3, None, "N", None, True),
}


def landed():
    return write_tables({
        "landed_files": [dict(generation=g, bucket="b", name=n, size=1, time_created=day(d), updated=day(d)) for g, (n, d, _) in FILES.items()] * 2,
        "file_lines": [dict(generation=g, line_no=i, line=line) for g, (_, _, lines) in FILES.items() for i, line in enumerate(lines)],
    })


def rows(history):
    at = lambda t: t and t.day
    return {(r.business_id, r.source_generation, at(r.valid_from), at(r.valid_to), r.name, r.stars, r.is_open) for r in history.collect()}


def test_history_of_all_files(spark):
    history = business_history(spark, landed())
    assert rows(history) == EXPECTED and history.count() == len(EXPECTED)


def test_files_may_come_one_by_one_and_again(spark, tmp_path):
    folder, store = landed(), str(tmp_path / "history")
    events, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("landed_files", "file_lines"))
    for newest in (1, 2, 2, 6):
        history = apply_business_files(events.where(f"generation <= {newest}"), lines, store)
    assert rows(history) == EXPECTED
    before = history.inputFiles()
    assert apply_business_files(events, lines, store).inputFiles() == before  # a rerun writes nothing


def test_no_files(spark, tmp_path):
    folder = landed()
    events, lines = (spark.read.parquet(f"{folder}/{t}.parquet").limit(0) for t in ("landed_files", "file_lines"))
    assert apply_business_files(events, lines, str(tmp_path / "history")).count() == 0
