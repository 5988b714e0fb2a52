"""Hand-sized checks of formulas, parsing, splits and effect models."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from halfstar.functions import centered_bin, genre_list, release_year, snap
from halfstar.operators import splits
from halfstar.operators.cleaning import clean_ratings, removed_rows
from halfstar.operators.effects import item_user_model
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.splits import assign_folds, holdout_split, latest_holdout, nested_split
from halfstar.sources import accepted_ratings, parse_film_lines, parse_rating_lines, resolve_film_lines

RATINGS = "user_id bigint, item_id bigint, rating double, ts bigint"


def test_snap_ties_to_even_and_clamp(spark):
    df = spark.createDataFrame([(3.25,), (3.75,), (4.25,), (4.75,), (-0.3,), (0.25,), (5.4,), (None,)], "p double")
    got = [r[0] for r in df.select(snap("p")).collect()]
    assert got == [3.0, 4.0, 4.0, 5.0, 0.5, 0.5, 5.0, None]


def test_whole_star_snap(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.2,), (5.6,)], "p double")
    assert [r[0] for r in df.select(snap("p", 1.0, 1.0, 5.0)).collect()] == [2.0, 4.0, 1.0, 5.0]


def test_bin_edges(spark):
    df = spark.createDataFrame([(0.75,), (0.76,)], "x double")
    assert [r[0] for r in df.select(centered_bin("x", 0.5)).collect()] == [1, 2]


def test_release_year_and_genres(spark):
    df = spark.createDataFrame(
        [("Harbor (1994) ", "A|B|A"), ("Short", ""), ("No year (19x4)", None),
         ("A line feed follows (1999)\n", None)], "t string, g string")
    rows = df.select(release_year("t").alias("y"), genre_list("g").alias("g")).collect()
    assert rows[0]["y"] == 1994 and sorted(rows[0]["g"]) == ["A", "B"]
    assert rows[1]["y"] is None and rows[1]["g"] == [None]
    assert rows[2]["y"] is None and rows[2]["g"] == [None]
    assert rows[3]["y"] is None


def test_rating_line_rules(spark):
    # Lines made up for the test, each exercising one acceptance rule.
    lines = [
        ("2::10::3::1001", True), ("  5::7::4.5::1113343200\r", True), ("1::2::3,5::100", False),
        ("1::2::3.5::1113343200000", False), ("1:2:3:4", False), ("", False), ("u::i::r::t", False),
        ("1::2::3.3::100", False), ("1::2::3::100::x", False), ("1::2:: 3::100", False),
        ("1\t2\t3\t100", False), ("1::2::5.0::9999999999", True),
    ]
    df = spark.createDataFrame([(s,) for s, _ in lines], "line string")
    parsed = {r["line"]: r for r in parse_rating_lines(df).collect()}
    for s, ok in lines:
        assert (parsed[s]["reason"] is None) == ok, s
    acc = accepted_ratings(parse_rating_lines(df.where(F.col("line") == "2::10::3::1001"))).collect()
    assert tuple(acc[0]) == (2, 10, 3.0, 1001)


def test_film_line_rules(spark):
    # Catalog lines made up for the test.
    rows = [('10::"Q" Road: Two (1999)::A', 1), ("11::X::Y (2000)::C", 2), ("12::Short", 3),
            ("13::First (1990)::D", 4), ("13::Other (1991)::D", 5), ("13::First (1990)::D", 6),
            (" 14 :: Spaced ::", 7)]
    df = spark.createDataFrame(rows, "line string, pos long")
    films, quarantine = resolve_film_lines(parse_film_lines(df))
    got = {r["item_id"]: (r["title"], r["genres"]) for r in films.collect()}
    assert got[10] == ('"Q" Road: Two (1999)', "A")
    assert got[11] == ("X", "Y (2000)::C")
    assert 12 not in got
    assert got[13] == ("First (1990)", "D")
    assert got[14] == (" Spaced ", "")
    reasons = {r["line"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {"12::Short", "13::Other (1991)::D"}


def test_clean_and_removed_rows(spark):
    raw = spark.createDataFrame(
        [(1, 1, 4.0, 10), (1, 1, 3.0, 20), (1, 1, 3.0, 20), (1, 2, 5.0, None), (1, 2, 2.0, 5),
         (2, 1, 6.0, 30), (2, 1, None, 40), (2, 2, 4.5, 7), (2, 2, 4.0, 7)], RATINGS)
    valid = {(r[0], r[1]): (r[2], r[3]) for r in clean_ratings(raw).collect()}
    assert valid == {(1, 1): (3.0, 20), (1, 2): (2.0, 5), (2, 2): (4.5, 7)}
    removed = [tuple(r) for r in removed_rows(raw, clean_ratings(raw)).collect()]
    assert (1, 1, 3.0, 20) not in removed and (1, 1, 4.0, 10) in removed
    assert (2, 1, None, 40) in removed and len(removed) == 5


def test_null_safe_anti_join(spark):
    raw = spark.createDataFrame([(1, 1, 2.0, None), (1, 1, 2.0, None), (2, 1, 3.0, 5)], RATINGS)
    valid = spark.createDataFrame([(1, 1, 2.0, None)], RATINGS)
    assert [tuple(r) for r in removed_rows(raw, valid).collect()] == [(2, 1, 3.0, 5)]


TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 20, 2.0), (2, 30, 4.0), (3, 10, 3.0)]
TEST = [(1, 30, 4.5), (3, 20, 2.0), (3, 30, 3.0)]


def _fit(spark, lam):
    train = spark.createDataFrame(TRAIN, "user_id bigint, item_id bigint, rating double")
    test = spark.createDataFrame(TEST, "user_id bigint, item_id bigint, rating double")
    m = item_user_model(train, lam, lam)
    bi = {r[0]: r[1] for r in m.table("b_i").collect()}
    bu = {r[0]: r[1] for r in m.table("b_u").collect()}
    preds = {(r[0], r[1]): r["pred"] for r in m.predict(test).collect()}
    return m, bi, bu, preds


def test_effects_exact_fractions(spark):
    m, bi, bu, preds = _fit(spark, 0.0)
    assert math.isclose(m.mu, 3.5)
    for k, v in {10: 0.5, 20: -1.0, 30: 0.5}.items():
        assert math.isclose(bi[k], v, abs_tol=1e-12)
    for k, v in {1: 0.75, 2: -1 / 6, 3: -1.0}.items():
        assert math.isclose(bu[k], v, abs_tol=1e-12)
    assert [round(preds[k], 6) for k in [(1, 30), (3, 20), (3, 30)]] == [4.75, 1.5, 3.0]
    m, bi, bu, preds = _fit(spark, 1.0)
    for k, v in {10: 3 / 8, 20: -2 / 3, 30: 1 / 4}.items():
        assert math.isclose(bi[k], v, abs_tol=1e-12)
    for k, v in {1: 31 / 72, 2: -11 / 96, 3: -7 / 16}.items():
        assert math.isclose(bu[k], v, abs_tol=1e-12)


def test_unseen_user_prediction(spark):
    train = spark.createDataFrame(TRAIN, "user_id bigint, item_id bigint, rating double")
    m = item_user_model(train)
    row = spark.createDataFrame([(9, 10, 4.0)], "user_id bigint, item_id bigint, rating double")
    assert m.predict(row).first()["pred"] is None
    assert math.isclose(m.predict(row, cold_start="zero").first()["pred"], 4.0)


def _random_ratings(spark, n, seed=7):
    rnd = random.Random(seed)
    rows = {(rnd.randint(1, n // 4), rnd.randint(1, 50)): rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0])
            for _ in range(n)}
    return spark.createDataFrame([(u, i, r, 1) for (u, i), r in rows.items()], RATINGS)


def test_holdout_laws_and_repartition(spark):
    df = _random_ratings(spark, 3000)
    a = holdout_split(df)
    b = holdout_split(df.repartition(7))
    key = ["user_id", "item_id", "split"]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())
    assert a.count() == df.count()
    dev = a.where("split = 'dev'")
    val = a.where("split = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    n = nested_split(a)
    assert n.where("split = 'validation'").count() == val.count()
    test = n.where("split = 'test'")
    train = n.where("split = 'train'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0


def test_fold_sizes(spark):
    df = _random_ratings(spark, 1000)
    sizes = sorted((r[0], r[1]) for r in assign_folds(df, 3).groupBy("fold").count().collect())
    counts = [c for _, c in sizes]
    assert [f for f, _ in sizes] == [1, 2, 3]
    assert max(counts) - min(counts) <= 1 and counts == sorted(counts, reverse=True)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.integers(0, 10**9, 5000), np.full(3000, 77)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.1])
    want = np.quantile(vals, [0.25, 0.5, 0.75, 0.1])
    assert np.allclose(q["quantiles"], want)


def test_latest_holdout_rules(spark):
    rows = [
        (1, 10, 4.0, 100), (1, 11, 3.0, 200), (1, 12, 5.0, 200),  # tie on ts: larger film id is held
        (2, 10, 2.0, None), (2, 13, 1.0, 5),                      # NULL ts is oldest
        (3, 14, 3.0, 9),                                          # one rating: never held
        (4, 10, 1.0, None), (4, 11, 2.0, None),                   # all NULL: larger film id
        (5, 10, 3.0, 1), (5, 15, 4.0, 2),                         # film 15 occurs nowhere else
        (6, 12, 3.0, 1), (6, 13, 3.0, 2), (6, 10, 3.0, 3),        # films 12 and 13 occur outside
    ]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    got = {(r["user_id"], r["item_id"]): r["split"] for r in latest_holdout(df).collect()}
    val = {k for k, v in got.items() if v == "validation"}
    assert len(got) == len(rows)
    assert val == {(1, 12), (2, 13), (4, 11), (6, 10)}


def test_cleaning_reduces_by_hash_aggregates_after_one_shuffle(spark, capsys):
    clean_ratings(spark.createDataFrame([(1, 2, 3.0, None), (1, 2, 4.0, None), (1, 3, 5.0, 7)],
                                        "user_id long, item_id long, rating double, ts long")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan and "ObjectHash" not in plan


def test_rows_outside_a_holdout_stay_where_they_are(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        id_ = F.col("id")
        rows = spark.range(0, 2000, 1, 4).select("id", (id_ % 50).alias("user_id"), (id_ % 20).alias("item_id"),
                                                 (id_ % 10 == 3).alias("held"), F.spark_partition_id().alias("at"))
        for repair in (splits.repair_holdout, splits.repair_inner):
            labelled = repair(rows).withColumn("now", F.spark_partition_id()).collect()
            assert len(labelled) == 2000
            assert all(r["now"] == r["at"] for r in labelled if r["id"] % 10 != 3)
    finally:
        spark.conf.set(threshold, before)
