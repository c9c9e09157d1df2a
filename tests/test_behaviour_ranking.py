"""Flows, surges, friends' reviews, forecasts, search and adjusted ratings."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from reviewlake.plans import behaviour as B
from reviewlake.plans import ranking as R
from reviewlake.plans.entities import cleaned
from tests.builders import write_tables
from tests.compare import assert_same
from tests.conftest import tables

CASES = [
    (B.state_visitor_flows, B.STATE_VISITOR_FLOWS_SQL),
    (B.business_review_surges, B.BUSINESS_REVIEW_SURGES_SQL),
    (B.friend_led_reviews, B.FRIEND_LED_REVIEWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, scale):
    assert_same(query(spark, tables(scale)), tables(scale), sql)


def review(i, user, business, date, stars=4.0, text=None):
    return {"review_id": f"r{i}", "user_id": user, "business_id": business, "date": date, "stars": stars, "text": text}


def test_friend_led_reviews_by_hand(spark):
    d = write_tables({
        "users": [{"user_id": "a", "friends": "b, c"}, {"user_id": "d", "friends": "a"}],
        "reviews": [review(1, "b", "x", "2020-01-01"), review(2, "c", "x", "2020-01-03"), review(3, "a", "x", "2020-01-03"),
                    review(4, "d", "x", "2020-02-01"), review(5, "b", "x", "2019-01-01"), review(6, "a", "y", "2020-01-01")],
    })
    got = {r.review_id: (r.friends_before, str(r.last_friend_date)[:10]) for r in B.friend_led_reviews(spark, d).collect()}
    assert got == {"r3": (1, "2020-01-01"), "r4": (1, "2020-01-03")}


def test_surge_needs_a_year_of_history(spark):
    d = write_tables({"reviews": [
        review(0, "u", "old", "2019-01-05"), *[review(i, "u", "old", "2020-01-09", 1.0) for i in range(1, 6)],
        review(6, "u", "new", "2019-02-05"), *[review(i, "u", "new", "2020-01-09") for i in range(7, 12)]]})
    got = [tuple(r) for r in B.business_review_surges(spark, d).collect()]
    assert [(g[0], str(g[1]), *g[2:]) for g in got] == [("old", "2020-01-01", 5, 1, 1.0, 4.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_year(spark, scale):
    rows = B.state_review_forecast(spark, tables(scale)).collect()
    known = {(r.state, str(r.month)): r.reviews for r in B.monthly_state_reviews(
        cleaned(spark, tables(scale), "review").where("date is not null"), cleaned(spark, tables(scale), "business")).collect()}
    assert len(rows) == 12 * len({s for s, m in known if m < "2021"})
    assert all(r.reviews == known.get((r.state, str(r.month)), 0) and r.forecast >= 0 for r in rows)
    repeated = sum(abs(known.get((r.state, f"2020{str(r.month)[4:]}"), 0) - r.reviews) for r in rows)
    assert sum(abs(r.forecast - r.reviews) for r in rows) <= 0.9 * repeated


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_equals_plain_scoring(spark, scale):
    phrase = "Friendly staff, and great coffee"
    texts = {}
    for r in cleaned(spark, tables(scale), "review").where("text is not null").collect():
        words = re.findall(r"[^\W\d_]+", r.text.lower())
        if words:
            texts[r.review_id] = words
    mean, n = sum(map(len, texts.values())) / len(texts), len(texts)
    wanted = {"friendly", "staff", "and", "great", "coffee"}
    having = Counter(w for words in texts.values() for w in wanted & set(words))
    scores = []
    for i, words in texts.items():
        f = Counter(w for w in words if w in wanted)
        score = sum(math.log(1 + (n - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * x / (x + 1.2 * (0.25 + 0.75 * len(words) / mean))
                    for w, x in f.items())
        scores.append((-round(score, 6), i))
    got = R.review_search(spark, tables(scale), phrase).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 21))
    assert [r.review_id for r in got] == [i for _, i in sorted(scores)[:20]]
    assert np.allclose([r.score for r in got], [-s for s, _ in sorted(scores)[:20]], atol=2e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_ratings_solve_the_equations(spark, scale):
    rows = cleaned(spark, tables(scale), "review").where("stars is not null").select("user_id", "business_id", "stars").collect()
    ids = {k: i for i, k in enumerate(sorted({("b", r.business_id) for r in rows} | {("u", r.user_id) for r in rows}))}
    mean = sum(r.stars for r in rows) / len(rows)
    matrix, right = 5 * np.eye(len(ids)), np.zeros(len(ids))
    for r in rows:
        b, u = ids["b", r.business_id], ids["u", r.user_id]
        matrix[[b, u, b, u], [b, u, u, b]] += 1
        right[[b, u]] += r.stars - mean
    exact = mean + np.linalg.solve(matrix, right)
    got = R.adjusted_business_ratings(spark, tables(scale)).collect()
    assert len(got) == sum(k == "b" for k, _ in ids)
    assert all(abs(r.stars_adjusted - exact[ids["b", r.business_id]]) < 1e-4 for r in got)


def test_empty_tables(spark):
    d = write_tables({"reviews": [], "businesses": [], "users": []})
    for query in (B.state_visitor_flows, B.business_review_surges, B.friend_led_reviews, B.state_review_forecast,
                  R.review_search, R.adjusted_business_ratings):
        assert query(spark, d).collect() == []
