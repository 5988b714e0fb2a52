"""Nearest vectors and hard negatives against brute force, on vectors made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import nearest, tiles
from halfstar.llm.hard_negatives import exact_scores, mine_hard_negatives
from halfstar.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, query_tile int"


def vectors(n, width=12):
    """Random vectors, one in four of them a copy of an earlier one, so that ties occur."""
    rng = random.Random(5)
    out = []
    for i in range(n):
        copied = i and rng.random() < 0.25
        v = rng.choice(out)[1] if copied else [float(np.float32(rng.gauss(0, 0.3))) for _ in range(width)]
        out.append((i, v, rng.randrange(3)))
    return out


ODD = [(1000, None, 1), (1001, [0.5] * 11 + [None], 1), (1002, [0.5] * 11 + [float("nan")], 1), (1003, [float("inf")] * 12, 1),
       (None, [0.5] * 12, 1)]


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 150)
    monkeypatch.setattr(nearest, "STRIP", 40)
    return lambda rows: spark.createDataFrame([(*r, "x", 7, 1) for r in rows], SCHEMA)


def by_score(scores, ids, i):
    return [j for j in sorted(range(len(ids)), key=lambda j: (-scores[i, j], ids[j])) if j != i]


def test_nearest(table):
    rows = vectors(400)
    odd = [*ODD, (1004, [0.0] * 12, 1), (1005, [], 1), rows[3], rows[20]]
    got = nearest_vectors(table(rows + odd), F.col("vec_id") % 20 == 0, count=7).collect()
    v = np.array([r[1] for r in rows])
    scores = np.array([[(a * b).sum() for b in v] for a in v])
    want = [(i, k + 1, j, scores[i, j]) for i in range(0, 400, 20) for k, j in enumerate(by_score(scores, range(400), i)[:7])]
    assert sorted(map(tuple, got)) == want


def test_nearest_of_few_rows(table):
    rows = [(0, [1.0, 2.0], 1), (1, [3.0], 1), (2, [0.0, 1.0, 5.0], 1)]
    assert sorted(map(tuple, nearest_vectors(table(rows), F.col("vec_id") == 0).collect())) == [(0, 1, 1, 3.0), (0, 2, 2, 2.0)]
    assert nearest_vectors(table(rows[:1]), F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(table([]), F.col("vec_id") == 0).count() == 0


def test_hard_negatives(table):
    rows = vectors(400)
    odd = [*ODD, (1004, [0.5] * 12, None), rows[0], rows[20]]
    got = mine_hard_negatives(table(rows + odd), F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    v = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    scores, label, want = v @ v.T, [r[2] for r in rows], []
    for i in range(0, 400, 10):
        others = by_score(scores, range(400), i)
        for p in [j for j in others if label[j] == label[i]][:3]:
            near = [j for j in others if label[j] != label[i] and 80 * scores[i, p] <= 100 * scores[i, j] <= 100 * scores[i, p]]
            want += [(i, p, k + 1, j, scores[i, p], scores[i, j]) for k, j in enumerate(near[:4])]
    assert len(want) > 200 and sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_few_rows(table):
    assert mine_hard_negatives(table([]), F.col("vec_id") == 0).count() == 0
    rows = [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.9], 2)]  # a positive below zero has no negatives
    assert mine_hard_negatives(table(rows), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("width,size", [(3, 10), (64, 10 ** 4), (1000, 10 ** 6), (7, 10 ** 7)])
def test_exact_scores(width, size):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-size, size, (30, width)) for _ in range(2))
    assert (exact_scores(a, b) == a @ b.T).all()


def test_scores_out_of_range():
    with pytest.raises(ValueError):
        exact_scores(np.full((1, 4), 2 ** 40), np.full((1, 4), 2 ** 40))
