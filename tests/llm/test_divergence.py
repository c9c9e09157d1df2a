"""The audit of sources against plain Python with whole numbers of any size."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewlake.llm import divergence
from reviewlake.llm.divergence import audit_sources, share

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, top=200):
    groups, spread, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    for lang in {g for g, _ in groups}:
        kept = [t for t, n in spread[lang].items() if n >= 3]
        whole = sum((c for (g, _), c in groups.items() if g == lang), Counter())

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count[x] for x in kept) + len(kept)) for t in kept}

        ps = {source: shares(c) for (g, source), c in groups.items() if g == lang}
        language = shares(whole)
        for source, p in ps.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in ps.items() if other != source]
            terms = [(-((p[t] - language[t]) ** 2 // language[t]), t.encode(), t) for t in kept
                     if groups[lang, source][t] and p[t] > language[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(sorted(items)[:most])]
    return sorted(out)


def documents():
    draw = random.Random(3)
    words = ["the", "The", "élan", "straße", "x", "y'z", "a1b", "ünder_way", "data", " ", "日本"] + [f"w{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(60)]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["web", "books", "news", None, "é"]), " ".join(draw.choices(words, k=draw.randint(0, 40))))
            for _ in range(150)]
    rows += [("en", "silent", None), ("en", "silent", ""), ("fr", "one", "once"), ("fr", "two", None), ("en", "long", "the data " * 50_000)]
    return rows + rows[:5]


def test_audit_equals_plain_python_whatever_the_cells(spark, monkeypatch):
    rows = documents()
    table = spark.createDataFrame([(i % 7, *r, "x") for i, r in enumerate(rows)], "n long, lang string, source string, text string, item string")
    want = expected(rows)
    assert sorted(tuple(r) for r in audit_sources(table).collect()) == want
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 10)
    assert sorted(tuple(r) for r in audit_sources(table).collect()) == want
    assert sorted(tuple(r) for r in audit_sources(table, top_terms=3).collect()) == expected(rows, 3)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 1, 7, 9 * 10**14, 10**15 - 1]), 10**15
    assert share(count, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in count]


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
