"""Neighbours of the hash-prefix forest against brute force."""

import math

import numpy as np
import pytest

from terrafoot.llm.prefix_forest import nearest

INF, NAN = math.inf, math.nan


def brute(rows, k):
    """Exact neighbours of every row."""
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    out = {}
    for i, c in zip(ids, cosine):
        order = [j for j in np.lexsort((ids, -np.round(c, 12))) if ids[j] != i][:k]
        out[i] = [(ids[j], c[j]) for j in order]
    return out


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_recall(spark, spread):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 24))
    vectors = centres[rng.integers(0, 40, 3000)] + spread * rng.standard_normal((3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, df.where("vec_id % 10 = 0"), k=5, block_rows=1000).collect()
    want = brute(rows, 5)
    hits = sum(r.vec_id in {j for j, _ in want[r.query_id]} for r in got)
    assert len(got) == 300 * 5 and hits / len(got) >= 0.9
    for r in got:
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_odd_vectors_and_ties(spark):
    rows = [
        (1, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (9, [0.0, 1.0]), (8, [-1.0, 0.0]), (8, [-1.0, 0.0]),
        (5, None), (6, [0.0, 0.0]), (7, [NAN, 1.0]), (10, [INF, 1.0]), (11, [None, 1.0]), (12, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (13, []),
    ]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest(df, df, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {1: [2, 3, 4], 2: [1, 3, 4], 3: [1, 2, 4], 4: [1, 2, 3], 8: [9, 1, 2], 9: [1, 2, 3]}
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [math.cos(i / 20), math.sin(i / 20)]) for i in range(12)]
    repeated = rows + [rows[0]] * 3 + [rows[1]] * 5 + [rows[4]] * 7
    df = spark.createDataFrame(repeated, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(df, df.where("vec_id in (0, 11)"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 11: [10, 9, 8, 7, 6]}


def test_other_vectors_of_the_own_id_take_no_places(spark):
    rows = [(0, [1.0, i / 1000]) for i in range(8)] + [(i, [1.0, i / 10]) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, df.limit(1), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
