"""Every stage of the corpus pipeline on documents made up for this test."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline

LINE = "Read more of our stories in the weekly letter to subscribers"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Plain texts, of which 0-8 share a line, 10 and 11 are near copies, 20 comes twice, and every fifth from 100 insults."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(["tar", "mek", "sol", "pin", "dru", "vel"], 3)) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(400)]
    texts[11] = texts[10] + " end"
    for i in range(9):
        texts[i] += "\n" + LINE
    toxic = {i for i in range(100, 400) if i % 5 == 0}
    for i in toxic:
        texts[i] = texts[i].replace(" ", " blorgface ", 3)
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "s1", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + [rows[20]], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), toxic


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    folder, docs, toxic = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == COLUMNS and ids(kept) == Counter({i: n for i, n in ids(docs).items() if i not in toxic})


def test_shared_lines_stay_once(spark, corpus):
    folder, docs, _ = corpus
    kept = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    assert kept.columns == COLUMNS and ids(kept) == ids(docs)
    assert {r.doc_id for r in kept.collect() if LINE in (r.text or "")} == {8}
    assert all(r.n_chars == len(r.text) for r in kept.collect())


def test_near_copies_go(spark, corpus):
    folder, docs, _ = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == COLUMNS and ids(kept) == Counter({i: n for i, n in ids(docs).items() if i != 11})


def test_mix_repeats_whole_documents(spark, corpus):
    folder, docs, _ = corpus
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == COLUMNS and max(ids(mixed).values()) <= 6 and not {900, 901} & set(ids(mixed))
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    total = sum(len((r.text or "").split()) for r in docs.collect())
    for source, weight in (("s0", 5), ("s1", 2), ("s2", 1)):
        assert abs(taken[source] - total * weight / 8) < 200


def test_copies_land_in_different_sequences(spark, corpus):
    """More pieces than one packing run orders by length, where equal ones stand side by side."""
    rows = [(i, f"text {i} " + "w " * (i % 90), "en", "s", 1) for i in range(3000)] * 3
    docs = spark.createDataFrame(rows, corpus[1].schema).repartition(3)
    held = defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs, corpus[0]).collect():
        held[r.doc_id].append(r.sequence_id)
    assert all(len(s) == 3 for s in held.values()) and len(held) == 3000
    assert sum(len(set(s)) > 1 for s in held.values()) > 0.95 * 3000


def test_all_stages(spark, corpus):
    folder, _, toxic = corpus
    packed = ids(corpus_pipeline.run(spark, folder))
    assert packed and not (toxic | {11, 900, 901}) & set(packed)
