"""Records of one business under several ids, against a comparison of all pairs."""

import math
import random

import pytest

from reviewlake.plans.identities import business_identities, group_identities
from tests.builders import write_tables


def grams(name):
    plain = "".join(c for c in (name or "").lower() if c.isalpha() or c.isdecimal())
    return {plain[i : i + 3] for i in range(len(plain) - 2)}


def kilometres(a, b):
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def by_all_pairs(rows, max_km=0.2, min_similarity=0.4):
    rows = [(f"{r[0]}:{r[1]}", grams(r[2]), r[3:]) for r in rows if None not in r[2:] and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    group = {key: key for key, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, ga, pa in rows:
            for b, gb, pb in rows:
                if ga & gb and len(ga & gb) / len(ga | gb) >= min_similarity and kilometres(pa, pb) <= max_km and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    size = {}
    for g in group.values():
        size[g] = size.get(g, 0) + 1
    return {(*key.split(":", 1), g, size[g]) for key, g in group.items() if size[g] > 1}


def made_up_places():
    draw, words = random.Random(8), ["Blue", "Café", "Grill", "No. 7", "the", "Bar", "北京烤鸭店", "Tacos"]
    rows = []
    for i in range(160):
        lat, lon = draw.choice([(34.0, -119.0), (89.9995, 10.0), (-20.0, 179.9999), (-20.0, -179.9999)])
        rows.append((draw.choice(["export", "partner"]), str(i), draw.choice([" ", "-"]).join(draw.choices(words, k=3)).upper(),
                     lat + draw.choice([0, 0.0004, 0.001, 0.002]) * (lat < 80), lon if abs(lon) > 179 else lon + draw.uniform(0, 0.004)))
    rows += [("export", "a", None, 34.0, -119.0), ("export", "b", "!!", 34.0, -119.0), ("export", "c", "Bar", None, -119.0),
             ("export", "d", "Bar", 91.0, -119.0), ("export", "e", "ab", 34.0, -119.0)]
    return rows


@pytest.mark.parametrize("max_km, min_similarity", [(0.2, 0.4), (0.05, 0.75), (1.0, 1.0)])
def test_groups_equal_those_of_all_pairs(spark, max_km, min_similarity):
    rows = made_up_places()
    table = spark.createDataFrame(rows, "source string, record_id string, name string, latitude double, longitude double")
    got = {tuple(r) for r in group_identities(table, max_km, min_similarity).collect()}
    assert got == by_all_pairs(rows, max_km, min_similarity) and got


def test_export_and_directory_are_matched(spark):
    place = {"address": "1 Main St", "city": "Reno", "state": "NV", "latitude": 39.5, "longitude": -119.8}
    folder = write_tables({
        "businesses": [{"business_id": "b1", "name": "Joe's Diner", **place}, {"business_id": "b2", "name": "JOES DINER!", **place},
                       {"business_id": "b3", "name": "Nail Studio", **place}],
        "partner_listings": [{"listing_id": 10, "name": "joe s diner", **place, "latitude": 39.5003},
                             {"listing_id": 11, "name": "Joe's Diner", **place, "latitude": 39.6}],
    })
    assert {tuple(r) for r in business_identities(spark, folder).collect()} == {
        ("export", "b1", "export:b1", 3), ("export", "b2", "export:b1", 3), ("partner", "10", "export:b1", 3)}
