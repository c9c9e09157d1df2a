"""Releases, changes and odd values of landed files, made up for these tests."""

import bisect
import datetime as dt
import json
import math

import pytest
from reviewlake.plans.loads import unusual_loads
from tests.builders import write_tables
from tests.conftest import tables


def business(i, name="N", **more):
    return json.dumps(dict(business_id=i, name=name, address="A", city="C", state="PA", stars=4, is_open=1, attributes={"WiFi": "no"}) | more)


def review(i, stars=3):
    return json.dumps(dict(review_id=i, user_id="u", business_id="b1", stars=stars, useful=0, funny=0, cool=0, text="t", date="2020-01-01 00:00:00"))


FILES = {  # generation: (name, month, lines)
    1: ("json_file/export_business.json", 1, [business("b1"), business("b2"), business("b3")]),
    2: ("json_file/export_review.json", 1, [review("r1"), review("r2")]),
    3: ("json_file/export_business.json", 2, [business("b1", attributes={"WiFi": "free"}, stars=5), business("b2"), business("b4")]),
    4: ("json_file/export_review.json", 2, ['{"review_id": "r9"}']),  # lacks required fields
    5: ("json_file/sub/Business.json", 4, [business("b1", attributes={"WiFi": "free"}, stars=5), business("b2"), business("b4")]),
    6: ("other/business.json", 4, [business("b9")]),
    7: ("json_file/export_review.json", 4, [review("r1"), review("r2", stars=None)]),
}


def landed():
    at = lambda month: dt.datetime(2024, month, 5, tzinfo=dt.timezone.utc)
    return write_tables({
        "landed_files": [dict(generation=g, bucket="b", name=n, size=1, time_created=at(m), updated=at(m)) for g, (n, m, _) in FILES.items()] * 2,
        "file_lines": [dict(generation=g, line_no=i, line=line) for g, (_, _, lines) in FILES.items() for i, line in enumerate(lines)],
    })


def read(spark, folder, newest):
    events, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("landed_files", "file_lines"))
    return events.where(f"generation <= {newest}"), lines


CHANGES = {
    (1, "b1", "business", "added", None), (1, "b2", "business", "added", None), (1, "b3", "business", "added", None),
    (2, "r1", "review", "added", None), (2, "r2", "review", "added", None),
    (3, "b1", "business", "changed", "attributes,stars"), (3, "b3", "business", "removed", None), (3, "b4", "business", "added", None),
    (7, "r2", "review", "changed", "stars"),
}


RELEASES = {
    (1, "business"): ("loaded", 1, 3), (1, "review"): ("loaded", 2, 2),
    (2, "business"): ("loaded", 3, 3), (2, "review"): ("failed", 2, 2),
    (4, "business"): ("loaded", 5, 3), (4, "review"): ("loaded", 7, 2),
} | {(m, e): ("kept", None, 0) for m in (1, 2, 4) for e in ("user", "tip", "checkin")}


def by_month(report):
    rows = report.collect()
    assert len(rows) == len(RELEASES)
    return {(r.release.month, r.entity): (r.status, r.generation, r.gold_rows) for r in rows}


def plain_distances(files):
    """The greatest difference of shares over all values, file by file."""
    found, before = {}, {}
    for generation, values in files:
        for key, own in values.items():
            old = before.get(key)
            if old:
                share = lambda xs, x: bisect.bisect_right(sorted(xs), x) / len(xs)
                d = max(abs(share(own, x) - share(old, x)) for x in {*own, *old})
                found[generation, *key] = (len(own), len(old), round(d, 9), d > 1.628 * math.sqrt(1 / len(own) + 1 / len(old)))
        for key, own in values.items():
            before.setdefault(key, []).extend(own)
    return found


def test_unusual_values(spark):
    files, names = [], {}
    for g in range(1, 12):
        records = [{"n": (i * i + g) % 7 if g != 9 else 100 + i, "s": "é" * (i % (g + 1)), "b": True, "o": {"n": 1}, "z": None} for i in range(3 * g)]
        if g % 4 == 0:
            records = [r | {"n": str(r["n"]), "f": 1.5} for r in records]
        names[g] = records
        values = {}
        for r in records:
            for k, v in r.items():
                if isinstance(v, str):
                    values.setdefault((k, "length"), []).append(len(v))
                elif isinstance(v, (int, float)) and not isinstance(v, bool):
                    values.setdefault((k, "value"), []).append(v)
        files.append((g, values))
    at = lambda g: dt.datetime(2024, 1, g, tzinfo=dt.timezone.utc)
    folder = write_tables({
        "landed_files": [dict(generation=g, bucket="b", name=f"x/Tip_{g}.json", size=1, time_created=at(g), updated=at(g)) for g in names],
        "file_lines": [dict(generation=g, line_no=i, line=json.dumps(r)) for g, rs in names.items() for i, r in enumerate(rs)],
    })
    rows = unusual_loads(spark, folder).collect()
    got = {(r.generation, r.field, r.measure): (r.n, r.n_before, round(r.distance, 9), r.unusual) for r in rows}
    expected = plain_distances(files)
    assert got == expected and len(rows) == len(expected) and got[9, "n", "value"][3]


def test_rows_are_unique_on_export_tables(spark):
    rows = unusual_loads(spark, tables("odd"))
    assert rows.count() == rows.select("generation", "field", "measure").distinct().count() > 0
