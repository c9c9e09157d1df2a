"""Text operators against plain Python over small tables, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import (
    language, line_dedup, mixing, packing, quality, shingle_join, substring_dedup, toxicity, training_order,
)

WORD = r"[^\x20\x09-\x0D]+"
LINE = "Subscribe to our weekly letter for more of these stories"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def texts() -> list[str | None]:
    """Made-up texts: empty, null, tied, very long, non-ASCII, with shared lines and passages."""
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ßu") for b in ("ra", "sen", "tól", "x")]
    plain = [" ".join(rng.choice(words, n)) for n in (1, 3, 40, 200, 200, 3000)]
    near = plain[3].split()
    near[100] = "changed"
    shared = [f"{t[:50]}\n  {LINE.upper() if i % 2 else LINE}\t\n{t[50:90]}" for i, t in enumerate(plain * 2)]
    around = [f"{i} {PASSAGE} end{i}" for i in range(4)]
    return [None, "", " \n ", "\n\n", *plain, plain[3], plain[3], " ".join(near), *shared, *around, PASSAGE * 2]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i == 5 else "s%d" % (i % 3), "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string").repartition(3).checkpoint()


def by_id(df, *columns) -> dict:
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_shared_lines_stay_in_the_last_document(documents):
    held = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    for i, t in enumerate(texts()):
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    expected = {}
    for i, t in enumerate(texts()):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or i == max(held[key(x)])]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert by_id(line_dedup.drop_shared_lines(documents), "text", "n_lines", "n_dropped") == expected


def test_repeated_strings_stay_where_they_first_occur(documents):
    seen, expected = set(), {}
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        gone = set()
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(data[a : a + 100])
        expected[i] = (bytes(b for a, b in enumerate(data) if a not in gone),)
    assert by_id(substring_dedup.drop_repeats(documents), "kept") == expected


def test_equal_rows_keep_their_text(spark):
    """The passages are made up for this test."""
    rows = [(1, PASSAGE), (1, PASSAGE), (2, f"{PASSAGE} and more"), (3, "x" * 40), (3, "x" * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in substring_dedup.drop_repeats(table).collect())
    assert kept == [(1, PASSAGE), (1, PASSAGE), (2, " and more"), (3, "x" * 40), (3, "x" * 40)]


def test_shingle_join_finds_every_link(documents):
    sets = {}
    for i, t in enumerate(texts()):
        w = re.findall(WORD, (t or "").lower())
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])} for i in sets}
    component = {i: i for i in sets}
    for _ in sets:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in sets}
    assert by_id(shingle_join.join_by_shingles(documents), "n_shingles", "n_links", "component_id") == {
        i: (len(sets[i]), len(links[i]), component[i]) for i in sets}


def test_signatures_of_similar_sets_meet():
    rng = np.random.default_rng(2)
    parts = shingle_join.Parts(80)
    for size in [*range(1, 40), 200, 3000]:
        whole = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        other = np.sort(whole[: max(1, -(-len(whole) * 80 // 100))])
        assert set(shingle_join.signatures(whole, parts)) & set(shingle_join.signatures(other, parts))


def test_quality_measures(documents):
    def plain(t):
        w = re.findall(WORD, t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {a + j for a in range(len(w) - 2) if seen[tuple(w[a : a + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(WORD, x)]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)

    got = by_id(quality.judge(documents), "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert got == {i: plain(t) for i, t in enumerate(texts())}


def test_texts_are_judged_by_stop_words_only_in_listed_languages(spark):
    """The texts are made up for this test."""
    rng = np.random.default_rng(5)
    text = " ".join("".join(rng.choice(["ка", "ро", "ми", "сту"], 3)) for _ in range(300))
    table = spark.createDataFrame([(1, text, "ru"), (2, text, None), (3, text, "en"), (4, text + " the of" * 9, "en-GB")], "doc_id long, text string, lang string")
    assert by_id(quality.judge(table), "kept") == {1: (True,), 2: (True,), 3: (False,), 4: (True,)}
    with pytest.raises(ValueError, match="_words"):
        quality.judge(table.withColumn("_words", table.text))


def test_every_shard_takes_its_quota(spark):
    rows = [(i, "w " * (i % 50 + 1), "ab"[i % 5 == 0]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, mixing.word_count(), block_words=8, shards=4).collect()
    took, target = Counter(), {}
    for r in mixed:
        source = rows[r.doc_id][2]
        target[source] = r.target
        assert r.taken == sum(s.words for s in r.shards)
        for s in r.shards:
            took[source, s.shard] += s.words
    assert set(took) == {(s, k) for s in "ab" for k in (1, 2, 3, 4)}
    assert all(abs(words - target[s] / 4) <= 16 for (s, _), words in took.items())


def test_mix_comes_near_targets_and_repeats_itself(documents):
    mixed = mixing.mix_sources(documents, mixing.word_count(), block_words=8)
    rows = mixed.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(documents, mixing.word_count(), block_words=8).collect()))
    sources = {i: None if i == 5 else i % 3 for i in range(len(texts()))}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(WORD, texts()[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)


def test_a_tiny_corpus_is_mixed_too(spark):
    two = spark.createDataFrame([(1, "a", "x y z"), (2, "b", "v w")], "doc_id long, source string, text string")
    rows = {r.doc_id: (r.target, r.taken) for r in mixing.mix_sources(two, mixing.word_count()).collect()}
    assert all(taken > 0 and abs(target - taken) <= 1 for target, taken in rows.values())


def test_blocks_go_to_the_highest_quotients(spark):
    for targets in ({"large": 64000.0} | {f"s{i:03}": 38.5 for i in range(100)}, {"a": 640.0, "b": 200.0, "c": 0.0, "d": 71.0}, {"a": 0.0}):
        table = spark.createDataFrame(list(targets.items()), "source string, target double")
        got = {(r.source, r.shard): r.blocks for r in mixing.shard_quotas(table, 64, 4).collect()}
        seats = int(sum(targets.values()) // 64)
        order = sorted((-t / (2 * k + 1), s) for s, t in targets.items() if t for k in range(seats))
        won = [Counter(s for _, s in order[seats * i // 4 : seats * (i + 1) // 4]) for i in range(4)]
        assert got == {(s, i + 1): won[i][s] for s in targets for i in range(4)}


def test_packed_pieces_hold_the_tokenizer_ids(documents):
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.tokenise(documents, folder, length=256)
    rows = packing.pack(pieces.withColumn("offset", pieces.start), capacity=256).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.length == 256 or r.piece == 0)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: coder.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts())}
    for places in map(sorted, sequences.values()):
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 256


def test_a_million_blanks_in_a_row(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 2_000_000 + "b"
    rows = packing.tokenise(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder).sort("piece").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    assert ids.tolist() == Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [0]


def test_shards_hold_every_id_and_resume(spark, documents, tmp_path):
    folder, path = os.environ["TOKENIZER_DIR"], str(tmp_path / "shards")
    training_order.write_shards(documents, path, folder, length=64, shard_bytes=4096)
    rows = sorted(training_order.read_shards(spark, path, length=64).collect())
    assert [r.slot for r in rows] == list(range(len(rows))) and len({r.shard for r in rows}) > 1
    coder = packing.Coder(*packing.tokenizer_files(folder))
    expected = Counter(x for t in texts() for x in coder.ids(t).tolist() if x)
    assert Counter(x for r in rows for x in np.frombuffer(r.ids, "<u2").tolist() if x) == expected
    assert sorted(training_order.read_shards(spark, path, length=64, from_slot=20).collect()) == rows[20:]


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permute(np.arange(size), size, key=9)) == list(range(size))


def test_classifiers_on_held_out_texts(spark):
    """Languages and insults are made up for this test."""
    rng = np.random.default_rng(3)
    stems = {"aa": ["tar", "mek", "sol", "pin"], "bb": ["øvu", "glé", "nyx", "wöf"]}
    rows = []
    for i in range(400):
        words = ["".join(rng.choice(stems["ab"[i % 2] * 2], 2)) for _ in range(40)]
        if i % 5 == 0:
            words[7] = "blorgface"
        rows.append((i, " ".join(words), "ab"[i % 2] * 2, int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learned, asked = table.where("doc_id < 300"), table.where("doc_id >= 300")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    model = language.learn(learned)
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language.identify(asked, model).collect())
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    model = toxicity.learn(learned)
    assert all((r.score >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in toxicity.score(asked, model).collect())
    assert all(0 <= r.score < toxicity.TOXIC_FROM for r in toxicity.score(odd, model).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        line_dedup.drop_shared_lines(none), substring_dedup.drop_repeats(none), shingle_join.join_by_shingles(none),
        quality.judge(none), mixing.mix_sources(none, mixing.word_count()), packing.pack(packing.tokenise(none, folder)),
        language.identify(none, language.learn(none)), toxicity.score(none, toxicity.learn(none)),
    ):
        assert result.count() == 0
