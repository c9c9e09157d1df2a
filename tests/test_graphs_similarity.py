"""Graph, similarity and spatial queries against brute-force answers."""

import collections
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from reviewlake.operators import graph as operators
from reviewlake.plans import graphs as G
from reviewlake.plans import similarity as S
from tests.builders import write_tables


def friend_tables(seed=3, n=40):
    rnd = random.Random(seed)
    users = []
    for i in range(n):
        friends = rnd.sample([f"u{j:02d}" for j in range(n + 5)], rnd.randint(0, 4))
        packed = ", ".join(friends) if friends else rnd.choice(["None", "", None])
        users.append(dict(user_id=f"u{i:02d}", name="x", friends=packed))
    users.append(dict(user_id="u00", name="dup", friends="u39,\tu38 ,,u00"))
    users.append(dict(user_id=None, name="nobody", friends="u01"))
    return users


def brute_edges(users):
    edges = set()
    for u in users:
        if u["user_id"] is None or not u["friends"]:
            continue
        for t in u["friends"].split(","):
            t = t.strip()
            if t and t != "None" and t != u["user_id"]:
                edges.add((u["user_id"], t))
    verts = {u["user_id"] for u in users if u["user_id"]} | {f for _, f in edges}
    return edges, sorted(verts)


def test_friend_graph_algorithms_match_brute_force(spark):
    users = friend_tables()
    d = write_tables({"users": users})
    edges, verts = brute_edges(users)
    assert {(r.user_id, r.friend_id) for r in G.friend_edges(spark, d).collect()} == edges

    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for v in verts:
        if v in comp:
            continue
        seen, stack = {v}, [v]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    got = {r.user_id: (r.component, r.component_size) for r in G.friend_components(spark, d).collect()}
    assert got == comp

    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    out = collections.defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[idx[v]] for v in verts if not out[v])
        new += 0.85 * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[idx[b]] += 0.85 * rank[idx[a]] / len(targets)
        rank = new
    got = {r.user_id: r.rank for r in G.friend_pagerank(spark, d).collect()}
    assert set(got) == set(verts)
    assert all(abs(got[v] - rank[idx[v]]) <= 1e-4 * rank[idx[v]] for v in verts)

    source = min(verts, key=lambda v: (-sum(1 for a, _ in edges if a == v), v))
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    assert {r.user_id: r.hops for r in G.friend_hops(spark, d).collect()} == dist

    labels = {v: v for v in verts}
    for _ in range(5):
        new = {}
        for v in verts:
            if not adj[v]:
                new[v] = labels[v]
                continue
            counts = collections.Counter(labels[u] for u in adj[v])
            best = max(counts.values())
            new[v] = min(lab for lab, c in counts.items() if c == best)
        labels = new
    assert {r.user_id: r.label for r in G.friend_communities(spark, d).collect()} == labels

    pairs = {}
    for a, b in edges:
        key = (min(a, b), max(a, b))
        pairs[key] = pairs.get(key, 0) + 1
    got = {(r.user_a, r.user_b): r.mutual for r in G.reciprocal_friendships(spark, d).collect()}
    assert got == {k: c == 2 for k, c in pairs.items()}


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def business_rows(seed=5, n=80):
    rnd = random.Random(seed)
    cats = ["Pizza", "Cafe", "Bars", "Sushi", "Hair"]
    rows = []
    for i in range(n):
        labels = rnd.sample(cats, rnd.randint(0, 3))
        rows.append(dict(business_id=f"b{i:03d}", name="n", address="a", city="c", state="PA",
                         latitude=40.0 + rnd.uniform(-0.02, 0.02), longitude=-75.0 + rnd.uniform(-0.02, 0.02),
                         is_open=rnd.choice([0, 1, 1]), categories=", ".join(labels) if labels else None))
    return rows


def test_nearby_competitors_match_brute_force(spark):
    rows = business_rows()
    d = write_tables({"businesses": rows})
    keep = [r for r in rows if r["is_open"]]
    labels = {r["business_id"]: {x.strip() for x in (r["categories"] or "").split(",") if x.strip()} for r in keep}
    expect = {}
    for a in keep:
        near = []
        for b in keep:
            if a is b or not labels[a["business_id"]] & labels[b["business_id"]]:
                continue
            km = haversine((a["latitude"], a["longitude"]), (b["latitude"], b["longitude"]))
            if km <= 1.0:
                near.append((km, b["business_id"]))
        best = min(near) if near else (None, None)
        expect[a["business_id"]] = (len(near), best[1])
    got = {r.business_id: (r.competitors, r.nearest_id) for r in S.nearby_competitors(spark, d).collect()}
    assert got == expect


def test_similar_businesses_match_brute_force(spark):
    rows = business_rows(seed=9)
    d = write_tables({"businesses": rows})
    labels = {r["business_id"]: {x.strip() for x in (r["categories"] or "").split(",") if x.strip()} for r in rows}
    labels = {k: v for k, v in labels.items() if v}
    expect = {}
    for a, la in labels.items():
        sims = sorted(
            ((-len(la & lb) / len(la | lb), b) for b, lb in labels.items() if b != a and la & lb)
        )[:5]
        expect[a] = [(b, round(-s, 9)) for s, b in sims]
    got = collections.defaultdict(list)
    for r in sorted(S.similar_businesses_by_category(spark, d).collect(), key=lambda r: (r.business_id, r.rank)):
        got[r.business_id].append((r.other_id, round(r.similarity, 9)))
    assert dict(got) == {k: v for k, v in expect.items() if v}


def test_items_alike_by_labels_match_brute_force(spark):
    rnd = random.Random(6)
    labels = {f"i{i:03d}": set(rnd.choices("abcdefghijklmn", weights=range(14, 0, -1), k=rnd.choice([1, 2, 3, 4, 6, 20]))) for i in range(400)}
    labels |= {f"same{i}": set("abc") for i in range(20)} | {"alone": {"z"}}
    items = spark.createDataFrame([(i, sorted(s, reverse=True)) for i, s in labels.items()], "id string, labels array<string>")
    got = collections.defaultdict(list)
    for r in sorted(S.similar_by_labels(items, 3).collect(), key=lambda r: (r.id, r["rank"])):
        got[r.id].append((-r.similarity, r.other))
    expect = {i: sorted((-len(s & t) / len(s | t), j) for j, t in labels.items() if j != i and s & t)[:3] for i, s in labels.items()}
    assert got == {i: found for i, found in expect.items() if found}


def test_sets_with_a_common_label_do_not_meet_in_pairs(spark):
    def met(n):
        heads = spark.createDataFrame([(["all", f"own{i}"], f"i{i}", 1) for i in range(n)], "set array<string>, id string, rn int")
        return S.alike_sets(heads, 2, whole=8).count()

    assert met(400) <= 4 * 400 and met(800) <= 4 * 800


def test_near_duplicate_reviews_find_copies(spark):
    rnd = random.Random(1)
    vocab = [f"w{i}" for i in range(500)]
    base = [" ".join(rnd.choice(vocab) for _ in range(60)) for _ in range(30)]
    rows = [dict(review_id=f"r{i:03d}", user_id="u", business_id="b", text=t) for i, t in enumerate(base)]
    words = base[0].split()
    words[30] = "changed"
    rows.append(dict(review_id="r900", user_id="u", business_id="b", text=" ".join(words)))
    rows.append(dict(review_id="r901", user_id="u", business_id="b", text=base[1].upper()))
    rows.append(dict(review_id="r902", user_id="u", business_id="b", text="too short"))
    d = write_tables({"reviews": rows})
    got = {(r.review_a, r.review_b): r.similarity for r in S.near_duplicate_reviews(spark, d).collect()}
    assert set(got) == {("r000", "r900"), ("r001", "r901")}
    assert got[("r001", "r901")] == 1.0 and 0.85 < got[("r000", "r900")] < 1.0


def test_pagerank_rounds_do_not_move_the_edges(spark, capsys):
    ids = spark.range(200).selectExpr("concat('u', id) id", "id v")
    edges = spark.range(1000).selectExpr("concat('u', id % 200) src", "concat('u', id * 7 % 199) dst").distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = operators.rank_links(ids, edges, parts)
    state = ids.selectExpr("v", "5L deg", "0.005D rank").repartition(parts, "v").cache()
    assert links.count() > state.count() == 200
    inflow = operators.rank_inflow(state, links)
    inflow.explain()
    moved = re.findall(r"Exchange hashpartitioning\((\w)#\w+, \d+\), ENSURE_REQUIREMENTS", capsys.readouterr().out)
    assert set(moved) == {"d"}
    assert abs(inflow.agg(F.sum("inflow")).first()[0] - links.count() * 0.001) < 1e-12


def test_near_duplicates_pair_all_copies_without_moving_words(spark, capsys):
    rnd = random.Random(4)
    text = [f"w{rnd.randrange(900)}" for _ in range(80)]
    edited = text[:40] + ["changed"] + text[41:]
    docs = [(f"a{i:02d}", " ".join(text)) for i in range(30)] + [(f"b{i}", " ".join(edited)) for i in range(5)] + [("c", " ".join(text[::-1]))]
    docs = spark.createDataFrame(docs, "id string, text string")
    found = S.near_duplicate_pairs(docs).collect()
    assert len(found) == 35 * 34 // 2 == len({(r.a, r.b) for r in found if r.a < r.b < "c"})
    assert {round(r.similarity, 9) for r in found if r.a[0] != r.b[0]} == {round(75 / 81, 9)}
    assert {r.similarity for r in found if r.a[0] == r.b[0]} == {1.0}

    S.text_signatures(docs, 12, 5).explain()
    assert not re.search("Exchange|Sort|Window|Generate", capsys.readouterr().out)

    pairs = spark.createDataFrame([("x0", "y", 0.9)], "a string, b string, similarity double")
    copies = spark.createDataFrame([(f"x{i}", "x0") for i in range(9)], "id string, text_id string")
    met = sorted((r.a, r.b) for r in S.with_copies(pairs, copies, chunk=2).collect())
    assert met == sorted([(f"x{i}", f"x{j}") for i in range(9) for j in range(i + 1, 9)] + [(f"x{i}", "y") for i in range(9)])
