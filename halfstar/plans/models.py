"""Effect-model jobs fitted on all valid ratings: the effect tables, their
rankings and histograms, and the extra genre and release-year effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import release_year
from halfstar.operators.effects import EffectModel, fit_effect
from halfstar.operators.profile import histogram, rank_top, shrinkage
from halfstar.plans.common_sql import EFFECTS_CTE, MERGED_CTE, NEW_ROWS_CTE, VALID_CTE
from halfstar.plans.context import LAM_I, LAM_U, RatingData

LAM_EXTRA = 5.0


def _raw(d: RatingData) -> EffectModel:
    return d.full_model(0.0, 0.0)


def item_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's mean deviation from the overall mean, with its count."""
    return _raw(RatingData(spark, folder)).table("b_i").select("item_id", "b_i", "n")


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean residual after the film effect, with its count."""
    return _raw(RatingData(spark, folder)).table("b_u").select("user_id", "b_u", "n")


def item_effects_reg(spark: SparkSession, folder: str) -> DataFrame:
    """Film effects shrunk toward zero with lambda 2."""
    return RatingData(spark, folder).full_model(LAM_I, LAM_U).table("b_i").select("item_id", "b_i", "n")


def user_effects_reg(spark: SparkSession, folder: str) -> DataFrame:
    """User effects shrunk with lambda 5 on top of the shrunken film effects."""
    return RatingData(spark, folder).full_model(LAM_I, LAM_U).table("b_u").select("user_id", "b_u", "n")


ITEM_EFFECTS_SQL = f"WITH {VALID_CTE}, {EFFECTS_CTE} SELECT * FROM bi0"
USER_EFFECTS_SQL = f"WITH {VALID_CTE}, {EFFECTS_CTE} SELECT * FROM bu0"
ITEM_EFFECTS_REG_SQL = f"WITH {VALID_CTE}, {EFFECTS_CTE} SELECT * FROM bi2"
USER_EFFECTS_REG_SQL = f"WITH {VALID_CTE}, {EFFECTS_CTE} SELECT * FROM bu5"


def _ranked(d: RatingData, effects: DataFrame, descending: bool) -> DataFrame:
    top = rank_top(effects.select("item_id", "b_i", "n"), "b_i", 10, descending)
    return top.join(d.films().select("item_id", "title"), "item_id", "left").select(
        "rank", "item_id", "title", "b_i", "n")


def best_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the largest raw effect."""
    d = RatingData(spark, folder)
    return _ranked(d, _raw(d).table("b_i"), True)


def worst_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the smallest raw effect."""
    d = RatingData(spark, folder)
    return _ranked(d, _raw(d).table("b_i"), False)


def best_items_reg(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the largest shrunken effect."""
    d = RatingData(spark, folder)
    return _ranked(d, d.full_model(LAM_I, LAM_U).table("b_i"), True)


def worst_items_reg(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the smallest shrunken effect."""
    d = RatingData(spark, folder)
    return _ranked(d, d.full_model(LAM_I, LAM_U).table("b_i"), False)


def _ranked_sql(table: str, direction: str) -> str:
    return f"""WITH {VALID_CTE}, {EFFECTS_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY round(b_i, 9) {direction}, item_id) AS rank FROM {table})
SELECT CAST(rank AS INTEGER) AS rank, r.item_id, f.title, r.b_i, r.n
FROM r LEFT JOIN films f USING (item_id) WHERE rank <= 10"""


BEST_ITEMS_SQL = _ranked_sql("bi0", "DESC")
WORST_ITEMS_SQL = _ranked_sql("bi0", "ASC")
BEST_ITEMS_REG_SQL = _ranked_sql("bi2", "DESC")
WORST_ITEMS_REG_SQL = _ranked_sql("bi2", "ASC")


def shrinkage_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and shrunken film effect side by side with sqrt(n)."""
    d = RatingData(spark, folder)
    return shrinkage(_raw(d).table("b_i"), d.full_model(LAM_I, LAM_U).table("b_i"))


SHRINKAGE_COMPARISON_SQL = f"""WITH {VALID_CTE}, {EFFECTS_CTE}
SELECT a.item_id, a.b_i AS original, b.b_i AS regularized, sqrt(a.n) AS sqrt_n
FROM bi0 a JOIN bi2 b USING (item_id)"""


def item_effect_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Raw film effects in 10 bins."""
    return histogram(_raw(RatingData(spark, folder)).table("b_i"), "b_i", bins=10)


ITEM_EFFECT_HISTOGRAM_SQL = f"""WITH {VALID_CTE}, {EFFECTS_CTE},
h AS (SELECT b_i AS x FROM bi0),
wd AS (SELECT CASE WHEN max(x) = min(x) THEN 1.0 ELSE (max(x) - min(x)) / 9 END AS w FROM h)
SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, (CAST(ceil(x / w - 0.5) AS BIGINT) - 0.5) * w AS lo,
       (CAST(ceil(x / w - 0.5) AS BIGINT) + 0.5) * w AS hi, count(*) AS n
FROM h, wd GROUP BY ALL"""


def _residual_rows(d: RatingData) -> DataFrame:
    """Valid ratings with their residual after the shrunken film and user effects."""
    m = d.full_model(LAM_I, LAM_U)
    return m.residual(d.valid().select("user_id", "item_id", "rating"))


def genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """A shrunken effect (lambda 5) per genre string, on what film and user effects leave."""
    d = RatingData(spark, folder)
    rows = _residual_rows(d).join(d.films().select("item_id", "genres"), "item_id", "left")
    return fit_effect(rows, "genres", F.col("_e"), LAM_EXTRA, "b_g").select("genres", "b_g", "n")


def year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """A shrunken effect (lambda 5) per release year taken from the title."""
    d = RatingData(spark, folder)
    films = d.films().select("item_id", release_year("title").alias("year"))
    rows = _residual_rows(d).join(films, "item_id", "left")
    return fit_effect(rows, "year", F.col("_e"), LAM_EXTRA, "b_y").select("year", "b_y", "n")


GENRE_EFFECTS_SQL = f"""WITH {VALID_CTE}, {EFFECTS_CTE}
SELECT f.genres, sum(v.rating - mu - b.b_i - u.b_u) / (count(*) + {LAM_EXTRA}) AS b_g, count(*) AS n
FROM valid v CROSS JOIN mu JOIN bi2 b USING (item_id) JOIN bu5 u USING (user_id)
LEFT JOIN films f ON f.item_id = v.item_id GROUP BY f.genres"""

YEAR_EFFECTS_SQL = f"""WITH {VALID_CTE}, {EFFECTS_CTE},
fy AS (SELECT item_id, CAST(regexp_extract(rtrim(title, ' '), '\\((\\d{{4}})\\)$', 1) AS VARCHAR) AS y FROM films)
SELECT CAST(CASE WHEN fy.y = '' THEN NULL ELSE fy.y END AS INTEGER) AS year,
       sum(v.rating - mu - b.b_i - u.b_u) / (count(*) + {LAM_EXTRA}) AS b_y, count(*) AS n
FROM valid v CROSS JOIN mu JOIN bi2 b USING (item_id) JOIN bu5 u USING (user_id)
LEFT JOIN fy ON fy.item_id = v.item_id GROUP BY 1"""


def refresh_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Film and user effects before and after the newly received ratings were merged in.

    The updated mean and effect tables are written for scoring. They come from the merged table alone, so merging an
    export again, in parts or after a stopped run gives the same tables.
    """
    d = RatingData(spark, folder)
    before, tables = d.full_model(LAM_I, LAM_U), d.tables_of("ratings", "rating_lines")
    after = d.stored_model(d.merged(), "refreshed", LAM_I, LAM_U, tables)
    tables.table("refreshed_mean", lambda: spark.createDataFrame([(after.mu,)], "mu double"))

    def moved(effect: str, key: str, name: str) -> DataFrame:
        old = before.table(name).select(key, F.col("n").alias("n_before"), F.col(name).alias("b_before"))
        return after.table(name).join(old, key, "left").select(
            F.lit(effect).alias("effect"), F.col(key).alias("id"), F.coalesce("n_before", F.lit(0)).alias("n_before"),
            F.col("n").alias("n_after"), "b_before", F.col(name).alias("b_after"))

    return moved("item", "item_id", "b_i").unionByName(moved("user", "user_id", "b_u"))


REFRESH_EFFECTS_SQL = f"""WITH {VALID_CTE}, {NEW_ROWS_CTE}, {EFFECTS_CTE}, {MERGED_CTE},
m AS (SELECT avg(rating) AS m FROM merged),
i AS (SELECT item_id, sum(rating - m) / (count(*) + 2.0) AS b, count(*) AS n FROM merged, m GROUP BY item_id),
u AS (SELECT r.user_id, sum(r.rating - m - i.b) / (count(*) + 5.0) AS b, count(*) AS n
      FROM merged r JOIN i USING (item_id), m GROUP BY r.user_id)
SELECT 'item' AS effect, i.item_id AS id, coalesce(o.n, 0) AS n_before, i.n AS n_after, o.b_i AS b_before, i.b AS b_after
FROM i LEFT JOIN bi2 o USING (item_id)
UNION ALL SELECT 'user', u.user_id, coalesce(o.n, 0), u.n, o.b_u, u.b FROM u LEFT JOIN bu5 o USING (user_id)"""
