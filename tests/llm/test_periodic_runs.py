"""Periodic runs against a plain search that tries every period."""

import hashlib
import random

from reviewlake.llm.periodic_runs import collapse_runs, describe_runs


def runs_by_trying(words):
    """Every longest stretch with a period, at its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, period) for (a, b), period in found.items())


def described(words):
    runs = runs_by_trying(words)
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    return (len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def texts():
    draw = random.Random(5)
    made = [None, "", " \n\t", "a " * 23, "a " * 24, "Tom tom " * 12, "ä b c\x1fd " * 12, "x y " * 40 + "x x y " * 40, "k " * 5000]
    for _ in range(300):
        words = []
        while len(words) < 150:
            root = [draw.choice("ab") for _ in range(draw.choice([1, 2, 3, 8, 9, 17, 30]))]
            words += (root * draw.randint(1, 5))[: -draw.randint(1, len(root))]
        made.append(draw.choice([" ", "\n", " \t"]).join(words))
    return made + made[-3:]


def test_runs_equal_those_found_by_trying_every_period(spark):
    rows = list(enumerate(texts())) + [(0, None), (4, "a " * 24)]  # repeated rows, each judged by itself
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, id string")
    got = [tuple(r) for r in describe_runs(collapse_runs(documents)).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256").collect()]
    split = lambda t: [w.decode() for w in (t or "").encode().split()]
    assert sorted(got, key=repr) == sorted(((i, *described(split(t))) for i, t in rows), key=repr)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
