"""Splits, cross-validation and model comparison jobs.

The splits are written once per input (see :class:`RatingData`); the tuning
curves are written too, so a stopped tuning run resumes from the last
finished stage instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import snap
from halfstar.operators import backtest
from halfstar.operators.effects import EffectModel
from halfstar.operators.metrics import rmse_col, scored_counts
from halfstar.operators.splits import draw_holdout, latest_holdout, repair_holdout
from halfstar.operators.tuning import cv_curve, fold_sums, grid, select_lambda as select_lambda_op
from halfstar.plans.common_sql import VALID_CTE
from halfstar.plans.context import LAM_I, LAM_U, SEED, SPLIT_P, LatestHeldOut, RatingData
from halfstar.sources.lines import MAX_EPOCH_SECONDS

ITEM_GRID = grid(1.5, 3.0, 0.25)
USER_GRID = grid(4.5, 5.5, 0.25)
# Candidate strengths of the genre-combination effect; genre groups are large,
# so the grid reaches well beyond the film and user strengths.
GENRE_GRID = grid(0.0, 100.0, 10.0)


# ---------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings labelled ``dev`` or ``validation`` (10%, stratified by
    rating quartile, seed 1); validation users and films all occur in dev."""
    return RatingData(spark, folder).outer_split()


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings with ``held``: the 10% draw of the holdout before its
    repair, exactly ``ceil(0.1 n)`` rows of each rating-quartile stratum."""
    d = RatingData(spark, folder)
    return draw_holdout(d.valid(), SPLIT_P, SEED, "outer").select("user_id", "item_id", "rating", "ts", "held")


def holdout_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the holdout draw that the repair returned to development because
    their user or their film occurs nowhere outside the draw; no row is lost."""
    d = RatingData(spark, folder)
    drawn = draw_holdout(d.valid(), SPLIT_P, SEED, "outer").withColumn("drawn", F.col("held"))
    repaired = repair_holdout(drawn)
    return repaired.where(F.col("drawn") & (F.col("split") == "dev")).select("user_id", "item_id", "rating", "ts")


def holdout_split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings labelled ``dev`` or ``validation``, where validation is
    each user's latest rating: a forward-looking holdout that scores a model
    on what users rated last rather than on a random draw."""
    return latest_holdout(RatingData(spark, folder).valid())


def nested_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings labelled ``train``, ``test``, ``dropped`` or ``validation``."""
    return RatingData(spark, folder).nested()


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every train row with its cross-validation fold (1..3)."""
    return RatingData(spark, folder).folds().select("user_id", "item_id", "rating", "fold")


def kfold_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fold rows whose user and film both occur in the other folds."""
    f = RatingData(spark, folder).folds()
    return f.where(F.col("scoring")).select("user_id", "item_id", "rating", "fold")


def _draw_sql(salt: str, source: str) -> str:
    return f"""
  SELECT s.*, CASE WHEN rk <= ceil(0.1 * n_s) THEN true ELSE false END AS held FROM (
    SELECT x.*, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, item_id) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n_s
    FROM (SELECT v.*, md5(concat('{salt}', ':', '1', ':', user_id, ':', item_id)) AS h,
                 (CASE WHEN rating > q1 AND q1 > q0 THEN 1 ELSE 0 END)
               + (CASE WHEN rating > q2 AND q2 > q1 THEN 1 ELSE 0 END)
               + (CASE WHEN rating > q3 AND q3 > q2 THEN 1 ELSE 0 END) AS stratum
          FROM {source} v,
               (SELECT min(rating) AS q0, quantile_cont(rating, 0.25) AS q1,
                       quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
                FROM {source}) q) x) s"""


# Folds of the train rows and the rows that each fold can score.
_FOLDS_CTE = """train AS (SELECT user_id, item_id, rating FROM nested WHERE split = 'train'),
test AS (SELECT user_id, item_id, rating FROM nested WHERE split = 'test'),
validation AS (SELECT user_id, item_id, rating FROM nested WHERE split = 'validation'),
folds AS (
  SELECT user_id, item_id, rating, CAST((rk - 1) % 3 + 1 AS INTEGER) AS fold FROM (
    SELECT t.*, row_number() OVER (ORDER BY md5(concat('fold', ':', '1', ':', user_id, ':', item_id)),
                                   user_id, item_id) AS rk
    FROM train t) f),
scoring AS (
  SELECT f.* FROM folds f
  WHERE EXISTS (SELECT 1 FROM folds g WHERE g.user_id = f.user_id AND g.fold <> f.fold)
    AND EXISTS (SELECT 1 FROM folds g WHERE g.item_id = f.item_id AND g.fold <> f.fold)),
mu_train AS (SELECT avg(rating) AS mu FROM train)"""

# Holdout, nested split and folds, stated directly with full-table windows.
SPLITS_CTE = f"""{VALID_CTE},
outer_draw AS ({_draw_sql('outer', 'valid')}),
outer_split AS (
  SELECT user_id, item_id, rating, ts,
         CASE WHEN held
               AND user_id IN (SELECT user_id FROM outer_draw WHERE NOT held)
               AND item_id IN (SELECT item_id FROM outer_draw WHERE NOT held)
              THEN 'validation' ELSE 'dev' END AS split
  FROM outer_draw),
dev AS (SELECT user_id, item_id, rating, ts FROM outer_split WHERE split = 'dev'),
inner_draw AS ({_draw_sql('inner', 'dev')}),
nested AS (
  SELECT user_id, item_id, rating, ts,
         CASE WHEN NOT held OR item_id NOT IN (SELECT item_id FROM inner_draw WHERE NOT held) THEN 'train'
              WHEN user_id IN (SELECT user_id FROM inner_draw WHERE NOT held) THEN 'test'
              ELSE 'dropped' END AS split
  FROM inner_draw
  UNION ALL
  SELECT * FROM outer_split WHERE split = 'validation'),
{_FOLDS_CTE}"""

HOLDOUT_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT * FROM outer_split"
_TIME_SPLIT_CTE = f"""{VALID_CTE},
r AS (SELECT v.*, row_number() OVER (PARTITION BY user_id ORDER BY ts IS NOT NULL DESC, ts DESC, item_id DESC) AS rk,
             count(*) OVER (PARTITION BY user_id) AS n FROM valid v),
h AS (SELECT *, rk = 1 AND n >= 2 AS held FROM r),
io AS (SELECT item_id, bool_or(NOT held) AS item_outside FROM h GROUP BY item_id),
by_time AS (SELECT user_id, item_id, rating, ts, CASE WHEN held AND item_outside THEN 'validation' ELSE 'dev' END AS split
            FROM h JOIN io USING (item_id))"""
HOLDOUT_SPLIT_BY_TIME_SQL = f"WITH {_TIME_SPLIT_CTE} SELECT * FROM by_time"

STRATIFIED_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT user_id, item_id, rating, ts, held FROM outer_draw"
HOLDOUT_REPAIR_SQL = f"""WITH {SPLITS_CTE}
SELECT d.user_id, d.item_id, d.rating, d.ts FROM outer_draw d
JOIN outer_split s ON s.user_id = d.user_id AND s.item_id = d.item_id WHERE d.held AND s.split = 'dev'"""

NESTED_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT * FROM nested"
KFOLD_ASSIGN_SQL = f"WITH {SPLITS_CTE} SELECT * FROM folds"
KFOLD_SCORING_ROWS_SQL = f"WITH {SPLITS_CTE} SELECT * FROM scoring"


# ---------------------------------------------------------------- tuning

def item_curve_table(d: RatingData) -> DataFrame:
    def build():
        mu = d.train_mean()
        sums = fold_sums(d.folds(), "item_id", F.col("rating") - F.lit(mu))
        return cv_curve(sums, "item_id", ITEM_GRID)
    return d.ws.table("cv_item_curve", build, partition_by=["fold"], grid=ITEM_GRID)


def chosen_lambda(curve: DataFrame) -> float:
    return float(select_lambda_op(curve).first()["chosen"])


def train_item_effects(d: RatingData, lam_i: float) -> DataFrame:
    def build():
        m = EffectModel(d.train_mean()).add(d.split("train"), "item_id", lam_i, "b_i")
        return m.table("b_i")
    return d.ws.table("train_item_effects", build, lam=lam_i)


def user_curve_table(d: RatingData, lam_i: float) -> DataFrame:
    def build():
        mu = d.train_mean()
        b_i = train_item_effects(d, lam_i).select("item_id", "b_i")
        rows = d.folds().join(b_i, "item_id", "left")
        sums = fold_sums(rows, "user_id", F.col("rating") - F.lit(mu) - F.col("b_i"))
        return cv_curve(sums, "user_id", USER_GRID)
    return d.ws.table("cv_user_curve", build, partition_by=["fold"], grid=USER_GRID, lam_i=lam_i)


def tuned(d: RatingData) -> tuple[float, float]:
    """(item lambda, user lambda) chosen by three-fold cross-validation on train."""
    def build():
        li = chosen_lambda(item_curve_table(d))
        lu = chosen_lambda(user_curve_table(d, li))
        return d.spark.createDataFrame([("item", li), ("user", lu)], "effect string, lambda double")
    t = {r["effect"]: r["lambda"] for r in d.ws.table("tuned_lambdas", build).collect()}
    return t["item"], t["user"]


def genre_curve_table(d: RatingData) -> DataFrame:
    """RMSE per (fold, lambda) of a shrunken effect per genre string fitted on
    the other folds, on top of the tuned film and user effects of train."""
    li, lu = tuned(d)

    def build():
        m = regularized_train_model(d)
        rows = m.residual(d.folds().select("user_id", "item_id", "rating", "fold", "scoring"))
        rows = rows.join(d.films().select("item_id", "genres"), "item_id", "left")
        return cv_curve(fold_sums(rows, "genres", F.col("_e")), "genres", GENRE_GRID)
    return d.tables_of("ratings", "films").table("cv_genre_curve", build, partition_by=["fold"], grid=GENRE_GRID, lam_i=li, lam_u=lu)


def cv_item_curve(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the shrunken film effect per fold and candidate strength."""
    return item_curve_table(RatingData(spark, folder)).select("fold", "lambda", "rmse", "n_scored")


def cv_user_curve(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the shrunken user effect on fixed film effects, per fold and strength."""
    d = RatingData(spark, folder)
    li = chosen_lambda(item_curve_table(d))
    return user_curve_table(d, li).select("fold", "lambda", "rmse", "n_scored")


def cv_genre_curve(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of a shrunken genre-combination effect on the tuned film and user
    effects, per fold and strength: tells whether a genre term is worth adding
    and how strongly to shrink it.  A scored row's film occurs in the other
    folds, so its genre string does too."""
    return genre_curve_table(RatingData(spark, folder)).select("fold", "lambda", "rmse", "n_scored")


def select_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Each fold's best film-effect strength and the mean of the winners."""
    return select_lambda_op(cv_item_curve(spark, folder))


def tune_lambdas(spark: SparkSession, folder: str) -> DataFrame:
    """The film and user strengths chosen by cross-validation, one row each."""
    li, lu = tuned(RatingData(spark, folder))
    return spark.createDataFrame([("item", li), ("user", lu)], "effect string, lambda double")


_ITEM_GRID_SQL = "[" + ", ".join(repr(x) for x in ITEM_GRID) + "]"
_USER_GRID_SQL = "[" + ", ".join(repr(x) for x in USER_GRID) + "]"

_TUNED_CTE = f"""fl AS (SELECT DISTINCT fold FROM folds),
li_grid AS (SELECT CAST(unnest({_ITEM_GRID_SQL}) AS DOUBLE) AS "lambda"),
oof_bi AS (
  SELECT fl.fold, l."lambda", g.item_id, sum(g.rating - m.mu) / (count(*) + l."lambda") AS b_i
  FROM fl, li_grid l, folds g, mu_train m WHERE g.fold <> fl.fold GROUP BY 1, 2, 3),
item_curve AS (
  SELECT s.fold, b."lambda", sqrt(avg(power(m.mu + b.b_i - s.rating, 2))) AS rmse, count(*) AS n_scored
  FROM scoring s CROSS JOIN mu_train m JOIN oof_bi b ON b.fold = s.fold AND b.item_id = s.item_id
  GROUP BY 1, 2),
item_best AS (SELECT fold, first("lambda" ORDER BY rmse, "lambda") AS best_lambda, min(rmse) AS best_rmse
              FROM item_curve GROUP BY fold),
li AS (SELECT avg(best_lambda) AS li FROM item_best),
bi_t AS (SELECT item_id, sum(rating - mu) / (count(*) + li) AS b_i FROM train, mu_train, li GROUP BY item_id, li),
lu_grid AS (SELECT CAST(unnest({_USER_GRID_SQL}) AS DOUBLE) AS "lambda"),
oof_bu AS (
  SELECT fl.fold, l."lambda", g.user_id, sum(g.rating - m.mu - b.b_i) / (count(*) + l."lambda") AS b_u
  FROM fl, lu_grid l, folds g JOIN bi_t b USING (item_id), mu_train m
  WHERE g.fold <> fl.fold GROUP BY 1, 2, 3),
user_curve AS (
  SELECT s.fold, u."lambda", sqrt(avg(power(m.mu + b.b_i + u.b_u - s.rating, 2))) AS rmse, count(*) AS n_scored
  FROM scoring s CROSS JOIN mu_train m JOIN bi_t b ON b.item_id = s.item_id
  JOIN oof_bu u ON u.fold = s.fold AND u.user_id = s.user_id
  GROUP BY 1, 2),
user_best AS (SELECT fold, first("lambda" ORDER BY rmse, "lambda") AS best_lambda FROM user_curve GROUP BY fold),
lu AS (SELECT avg(best_lambda) AS lu FROM user_best),
bu_t AS (SELECT t.user_id, sum(t.rating - mu - b.b_i) / (count(*) + lu) AS b_u
         FROM train t JOIN bi_t b USING (item_id), mu_train, lu GROUP BY t.user_id, lu)"""
TUNING_CTE = f"{SPLITS_CTE}, {_TUNED_CTE}"
TIME_TUNING_CTE = f"""{_TIME_SPLIT_CTE},
nested AS (SELECT * REPLACE (CASE split WHEN 'dev' THEN 'train' ELSE split END AS split) FROM by_time),
{_FOLDS_CTE}, {_TUNED_CTE}"""

CV_ITEM_CURVE_SQL = f"WITH {TUNING_CTE} SELECT * FROM item_curve"
_GENRE_GRID_SQL = "[" + ", ".join(repr(x) for x in GENRE_GRID) + "]"

CV_GENRE_CURVE_SQL = f"""WITH {TUNING_CTE},
fg AS (SELECT f.user_id, f.item_id, f.fold, fm.genres, f.rating - m.mu - b.b_i - u.b_u AS e
       FROM folds f CROSS JOIN mu_train m JOIN bi_t b USING (item_id) JOIN bu_t u USING (user_id)
       LEFT JOIN films fm ON fm.item_id = f.item_id),
lg_grid AS (SELECT CAST(unnest({_GENRE_GRID_SQL}) AS DOUBLE) AS "lambda"),
oof_bg AS (
  SELECT fl.fold, l."lambda", g.genres, sum(g.e) / (count(*) + l."lambda") AS b_g
  FROM fl, lg_grid l, fg g WHERE g.fold <> fl.fold GROUP BY 1, 2, 3),
genre_curve AS (
  SELECT s.fold, o."lambda", sqrt(avg(power(s.e - o.b_g, 2))) AS rmse, count(*) AS n_scored
  FROM fg s JOIN scoring sc ON sc.user_id = s.user_id AND sc.item_id = s.item_id
  JOIN oof_bg o ON o.fold = s.fold AND o.genres IS NOT DISTINCT FROM s.genres
  GROUP BY 1, 2)
SELECT * FROM genre_curve"""

CV_USER_CURVE_SQL = f"WITH {TUNING_CTE} SELECT * FROM user_curve"
SELECT_LAMBDA_SQL = f"""WITH {TUNING_CTE}
SELECT fold, best_lambda, best_rmse, (SELECT li FROM li) AS chosen FROM item_best"""
TUNE_LAMBDAS_SQL = f"""WITH {TUNING_CTE}
SELECT 'item' AS effect, li AS "lambda" FROM li UNION ALL SELECT 'user', lu FROM lu"""


# ---------------------------------------------------------------- comparison

METHODS = [
    "Average rating",
    "Movie Effect Model",
    "Combined Movie & User Effects Model",
    "Combined regularized Movie & User Effect on `test_set`",
    "Combined regularized Movie & User Effect on `validation`",
]


def regularized_train_model(d: RatingData) -> EffectModel:
    li, lu = tuned(d)
    return d.stored_model(d.split("train"), "train", li, lu)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE on test of the mean, film, film + user and regularized models
    fitted on train, and of the regularized model on validation."""
    d = RatingData(spark, folder)
    train = d.split("train").select("user_id", "item_id", "rating")
    test = d.split("test").select("user_id", "item_id", "rating")
    val = d.split("validation").select("user_id", "item_id", "rating")
    mu = d.train_mean()
    plain = d.stored_model(train, "train_plain", 0.0, 0.0)
    reg = regularized_train_model(d)
    scored = (EffectModel(mu, plain.effects[:1]).predict(test, "p2")
              .join(plain.table("b_u").select("user_id", "b_u"), "user_id", "left")
              .withColumn("p3", F.col("p2") + F.col("b_u")).drop("b_u")
              .withColumn("p1", F.lit(mu)))
    scored = reg.predict(scored, "p4")
    keys = ("p1", "p2", "p3", "p4")
    metrics = scored.agg(*[rmse_col(k, "rating").alias(f"rmse_{k}") for k in keys],
                         *[F.count_if(F.col(k).isNotNull()).alias(f"ns_{k}") for k in keys],
                         *[F.count_if(F.col(k).isNull()).alias(f"nu_{k}") for k in keys]).first()
    vm = reg.predict(val, "p5").agg(rmse_col("p5", "rating").alias("rmse"), *scored_counts("p5")).first()
    rows = [(i + 1, METHODS[i], metrics[f"rmse_p{i + 1}"], metrics[f"ns_p{i + 1}"], metrics[f"nu_p{i + 1}"])
            for i in range(4)]
    rows.append((5, METHODS[4], vm["rmse"], vm["n_scored"], vm["n_unscored"]))
    return spark.createDataFrame(rows, "step int, method string, rmse double, n_scored bigint, n_unscored bigint")


MODEL_COMPARISON_SQL = f"""WITH {TUNING_CTE},
bi0 AS (SELECT item_id, avg(rating - mu) AS b_i FROM train, mu_train GROUP BY item_id),
bu0 AS (SELECT t.user_id, avg(t.rating - mu - b.b_i) AS b_u FROM train t JOIN bi0 b USING (item_id), mu_train
        GROUP BY t.user_id),
sc AS (
  SELECT s.rating, m.mu AS p1, m.mu + b0.b_i AS p2, m.mu + b0.b_i + u0.b_u AS p3, m.mu + b1.b_i + u1.b_u AS p4
  FROM test s CROSS JOIN mu_train m
  LEFT JOIN bi0 b0 ON b0.item_id = s.item_id LEFT JOIN bu0 u0 ON u0.user_id = s.user_id
  LEFT JOIN bi_t b1 ON b1.item_id = s.item_id LEFT JOIN bu_t u1 ON u1.user_id = s.user_id),
sv AS (
  SELECT s.rating, m.mu + b1.b_i + u1.b_u AS p5
  FROM validation s CROSS JOIN mu_train m
  LEFT JOIN bi_t b1 ON b1.item_id = s.item_id LEFT JOIN bu_t u1 ON u1.user_id = s.user_id)
SELECT 1 AS step, '{METHODS[0]}' AS method, sqrt(avg(power(p1 - rating, 2))) AS rmse,
       count(p1) AS n_scored, count(*) - count(p1) AS n_unscored FROM sc
UNION ALL SELECT 2, '{METHODS[1]}', sqrt(avg(power(p2 - rating, 2))), count(p2), count(*) - count(p2) FROM sc
UNION ALL SELECT 3, '{METHODS[2]}', sqrt(avg(power(p3 - rating, 2))), count(p3), count(*) - count(p3) FROM sc
UNION ALL SELECT 4, '{METHODS[3]}', sqrt(avg(power(p4 - rating, 2))), count(p4), count(*) - count(p4) FROM sc
UNION ALL SELECT 5, '{METHODS[4]}', sqrt(avg(power(p5 - rating, 2))), count(p5), count(*) - count(p5) FROM sv
"""


def _scorecard(d: RatingData) -> DataFrame:
    """Measures of the tuned regularized model on the validation rows of ``d``; the scored rows are written for reuse."""
    reg = regularized_train_model(d)
    val = d.split("validation").select("user_id", "item_id", "rating", "ts")
    scored = d.ws.table("validation_scored",
                        lambda: reg.predict(val).withColumn("snapped", snap("pred")))
    hit = F.when(F.col("snapped").isNotNull(), (F.col("snapped") == F.col("rating")).cast("double"))
    return scored.agg(
        rmse_col("pred", "rating").alias("rmse"),
        rmse_col("snapped", "rating").alias("rmse_snapped"),
        F.avg(hit).alias("accuracy"),
        *scored_counts("pred"),
        F.min("pred").alias("min_pred"),
        F.max("pred").alias("max_pred"),
    )


def validation_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Error, snapped error and exact-hit accuracy of the tuned regularized
    model on the validation rows."""
    return _scorecard(RatingData(spark, folder))


def time_holdout_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The same measures where each user's latest rating is held out, with the
    strengths tuned on the other ratings: the error to expect on what users
    rate next, beside that of a random draw."""
    d = LatestHeldOut(spark, folder)
    li, lu = tuned(d)
    return _scorecard(d).select("*", F.lit(li).alias("lambda_item"), F.lit(lu).alias("lambda_user"))


_SCORECARD_CTE = """sv AS (
  SELECT s.rating, m.mu + b1.b_i + u1.b_u AS pred
  FROM validation s CROSS JOIN mu_train m
  LEFT JOIN bi_t b1 ON b1.item_id = s.item_id LEFT JOIN bu_t u1 ON u1.user_id = s.user_id),
sn AS (SELECT *, CASE WHEN round_even(pred / 0.5, 0) * 0.5 <= 0.5 THEN 0.5
                      WHEN round_even(pred / 0.5, 0) * 0.5 >= 5 THEN 5.0
                      ELSE round_even(pred / 0.5, 0) * 0.5 END AS snapped FROM sv)"""
_SCORECARD_MEASURES = """sqrt(avg(power(pred - rating, 2))) AS rmse, sqrt(avg(power(snapped - rating, 2))) AS rmse_snapped,
       avg(CASE WHEN snapped IS NULL THEN NULL WHEN snapped = rating THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(pred) AS n_scored, count(*) - count(pred) AS n_unscored, min(pred) AS min_pred, max(pred) AS max_pred"""

VALIDATION_SCORECARD_SQL = f"WITH {TUNING_CTE}, {_SCORECARD_CTE} SELECT {_SCORECARD_MEASURES} FROM sn"
TIME_HOLDOUT_SCORECARD_SQL = f"""WITH {TIME_TUNING_CTE}, {_SCORECARD_CTE}
SELECT {_SCORECARD_MEASURES}, (SELECT li FROM li) AS lambda_item, (SELECT lu FROM lu) AS lambda_user FROM sn"""


# ---------------------------------------------------------------- over time

def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error on each month's ratings of the regularized model fitted on all earlier months."""
    d = RatingData(spark, folder)
    return backtest.monthly_backtest(d.valid().where(F.col("ts").between(0, MAX_EPOCH_SECONDS)), LAM_I, LAM_U)


MONTHLY_BACKTEST_SQL = f"""WITH {VALID_CTE},
r AS (SELECT user_id, item_id, rating, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
      FROM valid WHERE ts BETWEEN 0 AND 9999999999),
months AS (SELECT DISTINCT month FROM r),
mu AS (SELECT m.month, count(r.rating) AS n, avg(r.rating) AS mu FROM months m LEFT JOIN r ON r.month < m.month GROUP BY m.month),
bi AS (SELECT m.month, r.item_id, sum(r.rating - m.mu) / (count(*) + 2.0) AS b_i
       FROM mu m JOIN r ON r.month < m.month GROUP BY m.month, r.item_id),
bu AS (SELECT m.month, r.user_id, sum(r.rating - m.mu - b.b_i) / (count(*) + 5.0) AS b_u
       FROM mu m JOIN r ON r.month < m.month JOIN bi b ON b.month = m.month AND b.item_id = r.item_id GROUP BY m.month, r.user_id),
p AS (SELECT r.month, m.n, r.rating, m.mu, m.mu + b.b_i + u.b_u AS pred
      FROM r JOIN mu m USING (month) LEFT JOIN bi b USING (month, item_id) LEFT JOIN bu u USING (month, user_id))
SELECT month, n AS n_train, count(pred) AS n_scored, count(*) - count(pred) AS n_unscored,
       sqrt(avg(power(pred - rating, 2))) AS rmse, sqrt(avg(power(mu - rating, 2)) FILTER (pred IS NOT NULL)) AS rmse_mean
FROM p GROUP BY month, n"""
