"""Approximate queries within their error bounds, model quality bars, streams."""

import math
import os

from pyspark.sql import functions as F

from reviewlake.plans import analytics as A
from reviewlake.plans import entities as E
from tests.conftest import tables


def test_approx_distinct_reviewers_within_five_percent(spark):
    d = tables("sf0.01")
    exact = {r.business_id: r.n for r in E.cleaned(spark, d, "review").groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in A.approx_distinct_reviewers(spark, d).collect():
        assert r.distinct_reviewers <= r.reviews
        assert abs(r.distinct_reviewers - exact[r.business_id]) <= 0.05 * exact[r.business_id]


def test_length_quantiles_within_rank_error(spark):
    d = tables("sf0.01")
    b = E.cleaned(spark, d, "business").select("business_id", F.col("state_partition").alias("state"))
    lengths = E.cleaned(spark, d, "review").where(F.col("text_length").isNotNull()).join(b, "business_id")
    per_state = {}
    for r in lengths.select("state", "text_length").collect():
        per_state.setdefault(r.state, []).append(r.text_length)
    for r in A.approx_length_quantiles_by_state(spark, d).collect():
        xs = sorted(per_state[r.state])
        assert r.reviews == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(xs) + 1e-9


def test_heavy_hitters_report_all_big_businesses(spark):
    d = tables("sf0.01")
    c = E.cleaned(spark, d, "checkin").where(F.col("business_id").isNotNull() & F.col("timestamp").isNotNull())
    counts = {r.business_id: r["count"] for r in c.groupBy("business_id").count().collect()}
    n = sum(counts.values())
    got = {r.business_id: r.checkins_estimate for r in A.approx_checkin_heavy_hitters(spark, d).collect()}
    assert {b for b, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.005 * n and abs(v - counts[b]) <= 0.005 * n for b, v in got.items())
