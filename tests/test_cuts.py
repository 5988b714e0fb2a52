"""Cut points between stars against every possible assignment."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from halfstar.operators import cuts
from halfstar.operators.cuts import STARS, fit_cuts, with_star
from halfstar.plans import scoring
from halfstar.plans.context import LAM_I, LAM_U, LatestHeldOut, RatingData


def every_assignment(rows):
    """The lowest of the assignments with the most hits, by trying all of them."""
    preds = sorted({p for p, _ in rows if p is not None})
    ways = list(itertools.combinations_with_replacement(STARS, len(preds)))
    hits = [sum(dict(zip(preds, way)).get(p) == r for p, r in rows) for way in ways]
    best = [way for way, h in zip(ways, hits) if h == max(hits)]
    lowest = tuple(map(min, zip(*best)))
    assert lowest in best or not preds
    return [min((p for p, s in zip(preds, lowest) if s >= star), default=None) for star in STARS]


@pytest.mark.parametrize("seed", range(6))
def test_cuts_against_every_assignment(spark, monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(cuts, "BLOCKS_PER_UNIT", [1, 2, 1000][seed % 3])
    preds = [round(rng.uniform(-1, 6), 2) for _ in range(6)]
    rows = [(p, min(5.0, max(0.5, float(round(p + rng.gauss(0, 1)))))) for p in preds for _ in range(3)] + [(None, 4.0)]
    df = spark.createDataFrame(rows, "pred double, rating double")
    assert fit_cuts(df) == every_assignment(rows)


def test_stars_from_cuts(spark):
    rows = spark.createDataFrame([(0.1,), (2.0,), (3.5,), (9.0,), (None,)], "pred double")
    given = [2.0, 2.0, 3.0, None, None, None, None, None, None, None]
    assert [r.star for r in with_star(rows, given).collect()] == [1.0, 1.0, 1.5, 1.5, None]
    assert fit_cuts(rows.limit(0).withColumn("rating", F.lit(1.0))) == [None] * 10
    assert {r.star for r in with_star(rows, [None] * 10).collect()} == {None}


def test_learned_cuts_beat_rounding(spark, small):
    rows = scoring.tune_star_cuts(spark, small).orderBy("star").collect()
    assert [r.star for r in rows] == STARS
    known = [r.cut for r in rows if r.cut is not None]
    assert known == sorted(known)
    scored = scoring.regularized_predictions(RatingData(spark, small)).where("pred IS NOT NULL").count()
    assert sum(r.n_new for r in rows) == scored
    assert all(r.hits_learn <= r.n_learn and r.hits_new <= r.n_new for r in rows)
    d = LatestHeldOut(spark, small)
    held = d.stored_model(d.split("train"), "train", LAM_I, LAM_U).predict(d.split("validation")).where("pred IS NOT NULL")
    assert sum(r.n_learn for r in rows) == held.count()
    for step in (0.5, 1.0):
        rounded = F.greatest(F.lit(step), F.least(F.lit(5.0), F.round(F.col("pred") / step) * step))
        assert sum(r.hits_learn for r in rows) >= held.where(rounded == F.col("rating")).count()
