"""Parsing at line ends, ties among recommended films, time zones and reuse of stored tables."""

import os

import numpy as np
import pytest
from halfstar.plans.context import RatingData
from halfstar.plans.explore import approx_dataset_overview, approx_rating_quartiles, ratings_per_year
from halfstar.plans.scoring import top_n_recommendations
from halfstar.session import Workspace, checkpoint_root
from halfstar.sources import parse_film_lines, parse_rating_lines


def write(spark, folder, rows):
    path = str(folder / "ratings.parquet")
    spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").coalesce(1).write.parquet(path)
    return str(folder)


@pytest.mark.parametrize("line", ["1::2::3::100\r\r", "1\n::2::3::100", "1::2\r::3::100"])
def test_control_characters_are_rejected(spark, line):
    assert parse_rating_lines(spark.createDataFrame([(line,)], "line string")).first().reason is not None


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("1::A::G\r\r", 1), ("6\n::A::G", 2)], "line string, pos long")
    rows = parse_film_lines(lines).orderBy("pos").collect()
    assert rows[0].genres == "G\r"
    assert rows[1].reason == "bad item_id"


def test_tied_films_are_recommended_by_id(spark, tmp_path):
    """Every film has the same ratings, given by its users in another order."""
    scores = [0.5, 1.0, 2.5, 3.5, 4.0, 4.5, 5.0, 3.0, 2.0, 1.5] * 10
    rng = np.random.default_rng(1)
    rows = [(100 * (i % 2) + u, i, float(s), 10 * i + u) for i in range(1, 61)
            for u, s in enumerate(rng.permutation(scores))]
    rows.append((999, 60, 3.0, 5))
    rows.append((998, 60, 3.0, 5))
    got = top_n_recommendations(spark, write(spark, tmp_path, rows)).where("user_id = 999").orderBy("rank").collect()
    effects = [(r.pred, r.item_id) for r in got]
    assert [i for _, i in effects] == list(range(1, 11))


def test_year_does_not_follow_the_time_zone(spark, tmp_path):
    folder = write(spark, tmp_path, [(1, 1, 3.0, 946684800), (2, 1, 3.5, 946684799)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert {r.year: r.n for r in ratings_per_year(spark, folder).collect()} == {2000: 1, 1999: 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tables_depend_on_their_own_sources(spark, tmp_path):
    folder = write(spark, tmp_path, [(1, 1, 3.0, 1)])
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    before = RatingData(spark, folder).ws.root
    spark.createDataFrame([("x",)], "line string").write.parquet(folder + "/rating_lines.parquet")
    assert RatingData(spark, folder).ws.root == before
    spark.createDataFrame([(2, 1, 3.0, 1)], "user_id long, item_id long, rating double, ts long").write.mode("append").parquet(folder + "/ratings.parquet")
    assert RatingData(spark, folder).ws.root != before


def test_second_writer_reads_the_first_table(spark, tmp_path):
    ws = Workspace(spark, [str(tmp_path)])
    ws.write(spark.range(3), "numbers")
    assert ws.write(spark.range(5), "numbers").count() == 3
    assert ws.is_complete("numbers")


def test_estimates_keep_their_bounds(spark, small):
    d = RatingData(spark, small)
    got = approx_dataset_overview(spark, small).first()
    assert got.n_rows == d.ratings().count()
    for name, column in (("n_users", "user_id"), ("n_items", "item_id")):
        exact = d.ratings().select(column).distinct().count()
        assert abs(got[name] - exact) <= 0.05 * exact
    for row in approx_rating_quartiles(spark, small).collect():
        values = np.sort([r[0] for r in d.valid().select(row.column).dropna().collect()])
        for p, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            below, upto = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert below - 0.01 * len(values) - 1 <= p * len(values) <= upto + 0.01 * len(values) + 1


def test_tables_follow_files_in_subfolders(spark, tmp_path):
    """A file replaced by one of equal length in a partition leaves the top folder as it was."""
    part = tmp_path / "year=2000" / "part.parquet"
    part.parent.mkdir()
    part.write_bytes(b"old")
    os.utime(part, (1_000_000, 1_000_000))
    before = Workspace(spark, [str(tmp_path)]).root
    assert Workspace(spark, [str(tmp_path)]).root == before
    part.write_bytes(b"new")
    assert Workspace(spark, [str(tmp_path)]).root != before
    Workspace(spark, [str(tmp_path / "none")])
