"""The vector join against all pairs of small made-up tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reviewlake.llm import vector_join


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CELL_VECTORS", 20)
    monkeypatch.setattr(vector_join, "HELD_VECTORS", 15)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.12).tolist() for i in range(200)]
    rows += [rows[0], [2 * x for x in rows[1]], None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0, 0.0], [1.0, 0.1]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j, w in usable.items() if i in usable and j != i and len(w) == len(usable[i]) and usable[i] @ w >= 0.95} for i in range(len(rows))}
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.join_by_cosine(table).collect()}
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i in links}


def test_empty_table(spark):
    assert vector_join.join_by_cosine(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_one_of_two_near_vectors_goes_to_the_other():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 4)), 5, axis=0) + rng.normal(size=(200, 4)) * 0.2
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    row, cell, own = vector_join.cells(vectors, vectors[::20], np.sqrt(0.1))
    goes = np.zeros((200, 10), dtype=bool)
    goes[row, cell] = True
    assert goes[np.arange(200), own].all()
    a, b = np.nonzero((vectors @ vectors.T >= 0.95) & (own[:, None] != own))
    assert len(a) and (goes[a, own[b]] != goes[b, own[a]]).all()


def test_cosines_close_to_the_threshold_are_told_apart(spark):
    at = lambda cosine: [cosine, float(np.sqrt(1 - cosine**2)), 0.0]
    rows = [(1, [1.0, 0.0, 0.0]), (2, at(0.95 + 1e-10)), (3, [0.95 - 1e-10, 0.0, float(np.sqrt(1 - (0.95 - 1e-10) ** 2))])]
    got = vector_join.join_by_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_unit_vectors_keep_their_places():
    odd = [None, [], [0.0, 0.0], [float("inf"), 1.0], [1.0, None]]
    units = vector_join.unit_vectors(pa.array([[3.0, 4.0], *odd, [0.0, -2.0, 0.0], [6e300, 8e300]], pa.list_(pa.float64()))).to_pylist()
    assert units[1:6] == [None] * 5
    assert [np.frombuffer(u).round(12).tolist() for u in units if u] == [[0.6, 0.8], [0.0, -1.0, 0.0], [0.6, 0.8]]
    assert vector_join.unit_vectors(pa.array(odd, pa.list_(pa.float64()))).null_count == 5
