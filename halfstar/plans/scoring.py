"""Scoring jobs: predict the newly received ratings (the accepted lines of the
raw export) with models fitted on all valid ratings, and evaluate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions import genre_list, release_year, snap
from halfstar.operators.cuts import STARS, fit_cuts, with_star
from halfstar.operators.effects import EffectModel
from halfstar.operators.metrics import accuracy, confusion, rmse, rmse_by
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import top_k_per_group
from halfstar.plans import models
from halfstar.plans.common_sql import EFFECTS_CTE, NEW_ROWS_CTE, PREDICTIONS_CTE, VALID_CTE
from halfstar.plans.context import LAM_I, LAM_U, LatestHeldOut, RatingData

OUT = ["user_id", "item_id", "rating", "pred"]
SCORING_CTE = f"{VALID_CTE}, {NEW_ROWS_CTE}, {EFFECTS_CTE}, {PREDICTIONS_CTE}"


def regularized_predictions(d: RatingData) -> DataFrame:
    rows = d.new_rows().select("user_id", "item_id", "rating")
    return d.full_model(LAM_I, LAM_U).predict(rows).select(*OUT)


def predict_item(spark: SparkSession, folder: str) -> DataFrame:
    """mu + raw film effect for each new row; NULL for an unknown film."""
    d = RatingData(spark, folder)
    m = d.full_model(0.0, 0.0)
    return EffectModel(m.mu, m.effects[:1]).predict(d.new_rows().select("user_id", "item_id", "rating")).select(*OUT)


def predict_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """mu + raw film effect + raw user effect; NULL when either is unknown."""
    d = RatingData(spark, folder)
    return d.full_model(0.0, 0.0).predict(d.new_rows().select("user_id", "item_id", "rating")).select(*OUT)


def predict_regularized(spark: SparkSession, folder: str) -> DataFrame:
    """mu + shrunken film and user effects, unclamped."""
    return regularized_predictions(RatingData(spark, folder))


PREDICT_ITEM_SQL = f"""WITH {VALID_CTE}, {NEW_ROWS_CTE}, {EFFECTS_CTE}
SELECT r.user_id, r.item_id, r.rating, mu + b.b_i AS pred
FROM new_rows r CROSS JOIN mu LEFT JOIN bi0 b ON b.item_id = r.item_id"""

PREDICT_ITEM_USER_SQL = f"""WITH {VALID_CTE}, {NEW_ROWS_CTE}, {EFFECTS_CTE}
SELECT r.user_id, r.item_id, r.rating, mu + b.b_i + u.b_u AS pred
FROM new_rows r CROSS JOIN mu LEFT JOIN bi0 b ON b.item_id = r.item_id LEFT JOIN bu0 u ON u.user_id = r.user_id"""

PREDICT_REGULARIZED_SQL = f"WITH {SCORING_CTE} SELECT * FROM pred"


def rmse_query(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the regularized predictions over scored rows, with counts."""
    return rmse(regularized_predictions(RatingData(spark, folder)))


RMSE_SQL = f"""WITH {SCORING_CTE}
SELECT sqrt(avg(power(pred - rating, 2))) AS rmse, count(pred) AS n_scored, count(*) - count(pred) AS n_unscored
FROM pred"""


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Range, exact quartiles and mean of the predictions, with the counts of
    missing and off-scale ones."""
    p = regularized_predictions(RatingData(spark, folder))
    counts = p.agg(F.count_if(F.col("pred").isNull()).alias("n_null"),
                   F.count_if(F.col("pred") < 0.5).alias("n_below"),
                   F.count_if(F.col("pred") > 5).alias("n_above")).first()
    q = exact_quantiles(p, "pred", [0.25, 0.5, 0.75])
    q1, med, q3 = q["quantiles"]
    row = (q["min"], q1, med, q["mean"], q3, q["max"], counts["n_null"], counts["n_below"], counts["n_above"])
    schema = ("min double, q1 double, median double, mean double, q3 double, max double, "
              "n_null bigint, n_below bigint, n_above bigint")
    return spark.createDataFrame([tuple(None if v is None else (float(v) if i < 6 else int(v))
                                        for i, v in enumerate(row))], schema)


PREDICTION_SUMMARY_SQL = f"""WITH {SCORING_CTE}
SELECT min(pred) AS min, quantile_cont(pred, 0.25) AS q1, quantile_cont(pred, 0.5) AS median,
       avg(pred) AS mean, quantile_cont(pred, 0.75) AS q3, max(pred) AS max,
       count(*) - count(pred) AS n_null, count(*) FILTER (WHERE pred < 0.5) AS n_below,
       count(*) FILTER (WHERE pred > 5) AS n_above
FROM pred"""


def snapped_rows(d: RatingData, step: float = 0.5, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    return regularized_predictions(d).withColumn("snapped", snap("pred", step, lo, hi))


def snap_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions rounded to half stars (ties to even) and clamped to 0.5..5."""
    return snapped_rows(RatingData(spark, folder))


def _snap_sql(step: float, lo: float, hi: float) -> str:
    s = f"round_even(pred / {step}, 0) * {step}"
    return (f"CASE WHEN pred IS NULL THEN NULL WHEN {s} <= {lo} THEN CAST({lo} AS DOUBLE) "
            f"WHEN {s} >= {hi} THEN CAST({hi} AS DOUBLE) ELSE {s} END")


SNAPPED_CTE = f"{SCORING_CTE}, sn AS (SELECT *, {_snap_sql(0.5, 0.5, 5.0)} AS snapped FROM pred)"
SNAP_PREDICTIONS_SQL = f"WITH {SNAPPED_CTE} SELECT * FROM sn"


def snapped_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of snapped half-star predictions equal to the rating."""
    return accuracy(snapped_rows(RatingData(spark, folder)))


def _accuracy_sql(table: str) -> str:
    return (f"SELECT avg(CASE WHEN snapped IS NULL THEN NULL WHEN snapped = rating THEN 1.0 ELSE 0.0 END) "
            f"AS accuracy, count(snapped) AS n_scored, count(*) - count(snapped) AS n_unscored FROM {table}")


SNAPPED_ACCURACY_SQL = f"WITH {SNAPPED_CTE} {_accuracy_sql('sn')}"


def snapped_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the snapped half-star predictions."""
    return rmse(snapped_rows(RatingData(spark, folder)), "snapped")


SNAPPED_RMSE_SQL = f"""WITH {SNAPPED_CTE}
SELECT sqrt(avg(power(snapped - rating, 2))) AS rmse, count(snapped) AS n_scored,
       count(*) - count(snapped) AS n_unscored FROM sn"""


def whole_star_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of predictions snapped to whole stars (1..5) equal to the rating."""
    return accuracy(snapped_rows(RatingData(spark, folder), 1.0, 1.0, 5.0))


WHOLE_STAR_ACCURACY_SQL = (f"WITH {SCORING_CTE}, sn AS (SELECT *, {_snap_sql(1.0, 1.0, 5.0)} AS snapped FROM pred) "
                           f"{_accuracy_sql('sn')}")


def snapped_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (rating, snapped prediction), a missing prediction included."""
    return confusion(snapped_rows(RatingData(spark, folder)))


SNAPPED_CONFUSION_SQL = f"WITH {SNAPPED_CTE} SELECT rating, snapped, count(*) AS n FROM sn GROUP BY ALL"


def rmse_by_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Error of scored rows by floor(log10(ratings of the user))."""
    d = RatingData(spark, folder)
    counts = d.valid().groupBy("user_id").agg(F.count("*").alias("c"))
    scored = regularized_predictions(d).where(F.col("pred").isNotNull()).join(counts, "user_id")
    bucket = F.floor(F.log10("c")).cast("int")
    return rmse_by(scored.withColumn("bucket", bucket), ["bucket"]).select("bucket", "n_scored", "rmse")


RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {SCORING_CTE},
uc AS (SELECT user_id, count(*) AS c FROM valid GROUP BY user_id)
SELECT CAST(floor(log10(c)) AS INTEGER) AS bucket, count(*) AS n_scored, sqrt(avg(power(pred - rating, 2))) AS rmse
FROM pred JOIN uc USING (user_id) WHERE pred IS NOT NULL GROUP BY 1"""


def rmse_by_item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Error of scored rows by floor(log10(ratings of the film)): shows whether
    the shrunken effects fail on rarely rated films.  A scored row's film
    always has valid ratings, since an unknown film leaves the row unscored."""
    d = RatingData(spark, folder)
    counts = d.valid().groupBy("item_id").agg(F.count("*").alias("c"))
    scored = regularized_predictions(d).where(F.col("pred").isNotNull()).join(counts, "item_id")
    bucket = F.floor(F.log10("c")).cast("int")
    return rmse_by(scored.withColumn("bucket", bucket), ["bucket"]).select("bucket", "n_scored", "rmse")


RMSE_BY_ITEM_POPULARITY_SQL = f"""WITH {SCORING_CTE},
ic AS (SELECT item_id, count(*) AS c FROM valid GROUP BY item_id)
SELECT CAST(floor(log10(c)) AS INTEGER) AS bucket, count(*) AS n_scored, sqrt(avg(power(pred - rating, 2))) AS rmse
FROM pred JOIN ic USING (item_id) WHERE pred IS NOT NULL GROUP BY 1"""


def rmse_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Error of scored rows per genre of the film (once per distinct genre)."""
    d = RatingData(spark, folder)
    scored = regularized_predictions(d).where(F.col("pred").isNotNull())
    with_g = scored.join(d.films().select("item_id", "genres"), "item_id", "left")
    ex = with_g.select(F.explode(genre_list("genres")).alias("genre"), "pred", "rating")
    return rmse_by(ex, ["genre"]).select("genre", "n_scored", "rmse")


RMSE_BY_GENRE_SQL = f"""WITH {SCORING_CTE},
g AS (SELECT p.rating, p.pred,
             CASE WHEN f.genres IS NULL OR f.genres = '' THEN [NULL]
                  ELSE list_distinct(string_split(f.genres, '|')) END AS gl
      FROM pred p LEFT JOIN films f USING (item_id) WHERE p.pred IS NOT NULL),
e AS (SELECT rating, pred, unnest(gl) AS genre FROM g)
SELECT genre, count(*) AS n_scored, sqrt(avg(power(pred - rating, 2))) AS rmse FROM e GROUP BY genre"""


# Predictions are compared to 9 decimals, so film effects closer than this may tie.
TIE = 2e-9


def top_n_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every user, the ``n`` unrated films with the highest predicted rating.

    For a fixed user the prediction orders films as the film effect does, so
    films are ranked once by ``b_i``; a user with ``c`` ratings can only need
    the first ``n + c`` of them and those that tie with the last, as equal
    predictions go to the smaller film id.  Each user emits just those
    candidate ranks, rated films are removed with an anti join, and the best ``n``
    per user are kept in two ranking steps, so even a user who rated a large
    share of all films is ranked across many tasks.  No user-by-film cross
    product is formed.
    """
    d = RatingData(spark, folder)
    m = d.full_model(LAM_I, LAM_U)
    b_i = m.table("b_i").select("item_id", "b_i")
    b_u = m.table("b_u").select("user_id", "b_u")
    per_user = d.valid().groupBy("user_id").agg(F.count("*").alias("c"))
    depth = per_user.agg(F.max("c")).first()[0] or 0
    order = [F.col("b_i").desc(), F.col("item_id").asc()]
    # Only the first n + max(c) films and their ties can ever be needed: a distributed top-k.
    least = b_i.orderBy(*order).limit(n + depth).agg(F.min("b_i")).first()[0]
    top = b_i.where(F.col("b_i") >= F.lit(least) - TIE)
    # ``upto`` is the last rank whose film may tie with this one.
    upto = F.expr(f"count(*) OVER (ORDER BY b_i DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE}D FOLLOWING)")
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("r"), upto.cast("int").alias("upto"))
    n_top = ranked.count()
    ends = per_user.withColumn("r", F.least(F.col("c") + F.lit(n), F.lit(n_top)).cast("int")).join(ranked.select("r", "upto"), "r")
    cand = ends.select("user_id", F.explode(F.sequence(F.lit(1), F.col("upto"))).alias("r"))
    ranked = ranked.drop("upto")
    cand = cand.join(ranked, "r").join(d.valid().select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    cand = cand.join(b_u, "user_id").withColumn("pred", F.lit(m.mu) + F.col("b_i") + F.col("b_u"))
    order = [F.round("pred", 9).desc(), F.col("item_id").asc()]
    best = top_k_per_group(cand, ["user_id"], order, "item_id", n, rank="rank", max_group_rows=n_top)
    return best.select("user_id", "rank", "item_id", "pred")


TOP_N_RECOMMENDATIONS_SQL = f"""WITH {VALID_CTE}, {EFFECTS_CTE},
users AS (SELECT DISTINCT user_id FROM valid),
cand AS (SELECT u.user_id, b.item_id, mu + b.b_i + bu.b_u AS pred
         FROM users u CROSS JOIN bi2 b CROSS JOIN mu JOIN bu5 bu ON bu.user_id = u.user_id
         WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = u.user_id AND v.item_id = b.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, item_id) AS rank FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, pred FROM r WHERE rank <= 10"""


# Each term with the predictions without and with it.
TERMS = {"film": ("mean", "film"), "user": ("film", "user"), "shrinkage": ("user", "shrunken"),
         "genres": ("shrunken", "genres"), "year": ("shrunken", "year")}


def term_gains(spark: SparkSession, folder: str) -> DataFrame:
    """By how much each term of the effect model lowers the squared error on new rows, with a standard error.

    Rows of one user or of one film err together, so the standard error is clustered by both: the squared totals of
    users and of films are added, and those of user-film pairs, counted twice by then, are taken off.
    """
    d = RatingData(spark, folder)
    plain, shrunken = d.full_model(0.0, 0.0), d.full_model(LAM_I, LAM_U)
    rows = shrunken.predict(d.new_rows().select("user_id", "item_id", "rating"), "shrunken").where(F.col("shrunken").isNotNull())
    rows = plain.predict(EffectModel(plain.mu, plain.effects[:1]).predict(rows, "film"), "user").withColumn("mean", F.lit(plain.mu))
    films = d.films().select("item_id", "genres", release_year("title").alias("y"))
    genres = models.genre_effects(spark, folder).select(F.col("genres").alias("g"), "b_g")
    years = models.year_effects(spark, folder).select(F.col("year").alias("of"), "b_y")
    rows = (rows.join(films, "item_id", "left").join(genres, F.col("genres").eqNullSafe(F.col("g")), "left")
            .join(years, F.col("y").eqNullSafe(F.col("of")), "left").drop("genres")
            .withColumn("genres", F.col("shrunken") + F.col("b_g")).withColumn("year", F.col("shrunken") + F.col("b_y")))

    def error(p: str) -> Column:
        return F.pow(F.col(p) - F.col("rating"), 2)

    each = F.explode(F.array(*[F.struct(F.lit(t).alias("term"), error(a).alias("before"), error(b).alias("after")) for t, (a, b) in TERMS.items()]))
    pairs = rows.select("user_id", "item_id", each.alias("e")).groupBy("e.term", "user_id", "item_id").agg(
        F.sum("e.before").alias("before"), F.sum("e.after").alias("after"), F.count("*").alias("n")).checkpoint()
    n, gain = F.sum("n"), F.sum(F.col("before") - F.col("after")) / F.sum("n")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string").join(pairs.groupBy("term").agg(
        F.sqrt(F.sum("before") / n).alias("rmse_before"), F.sqrt(F.sum("after") / n).alias("rmse_after"), gain.alias("gain"),
        n.alias("n_scored")), "term", "left").checkpoint()  # five rows
    off = pairs.join(F.broadcast(terms.select("term", "gain")), "term").withColumn("off", F.col("before") - F.col("after") - F.col("n") * F.col("gain"))

    def squares(*cluster: str) -> DataFrame:
        return off.groupBy("term", *cluster).agg(F.sum("off").alias("off")).select(
            "term", (F.pow("off", F.lit(2)) * (1 if len(cluster) == 1 else -1)).alias("square"))

    spread = squares("user_id").unionByName(squares("item_id")).unionByName(squares("user_id", "item_id")).groupBy("term").agg(
        F.sum("square").alias("square"))
    se = F.when(F.col("square") >= 0, F.sqrt("square") / F.col("n_scored"))
    return terms.join(spread, "term", "left").select(
        "term", "rmse_before", "rmse_after", "gain", se.alias("se"), F.coalesce("n_scored", F.lit(0)).alias("n_scored"))


_TERM_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS term, user_id, item_id, power({a} - rating, 2) AS b, power({b} - rating, 2) AS a FROM s"
    for t, (a, b) in {k: tuple(f"p_{x}" for x in v) for k, v in TERMS.items()}.items())
TERM_GAINS_SQL = f"""WITH {SCORING_CTE}, g AS ({models.GENRE_EFFECTS_SQL}), y AS ({models.YEAR_EFFECTS_SQL}),
f AS (SELECT item_id, genres, TRY_CAST(regexp_extract(rtrim(title, ' '), '\\((\\d{{4}})\\)$', 1) AS INTEGER) AS year FROM films),
s AS (SELECT p.user_id, p.item_id, p.rating, mu AS p_mean, mu + bi0.b_i AS p_film, mu + bi0.b_i + bu0.b_u AS p_user,
             p.pred AS p_shrunken, p.pred + g.b_g AS p_genres, p.pred + y.b_y AS p_year
      FROM pred p CROSS JOIN mu JOIN bi0 USING (item_id) JOIN bu0 USING (user_id) LEFT JOIN f ON f.item_id = p.item_id
      LEFT JOIN g ON g.genres IS NOT DISTINCT FROM f.genres LEFT JOIN y ON y.year IS NOT DISTINCT FROM f.year
      WHERE p.pred IS NOT NULL),
e AS ({_TERM_ROWS_SQL}),
t AS (SELECT term, sqrt(avg(b)) AS rmse_before, sqrt(avg(a)) AS rmse_after, avg(b - a) AS gain, count(*) AS n_scored FROM e GROUP BY term),
o AS (SELECT term, user_id, item_id, b - a - gain AS o FROM e JOIN t USING (term)),
q AS (SELECT term, power(sum(o), 2) AS q FROM o GROUP BY term, user_id UNION ALL
      SELECT term, power(sum(o), 2) FROM o GROUP BY term, item_id UNION ALL
      SELECT term, -power(sum(o), 2) FROM o GROUP BY term, user_id, item_id),
v AS (SELECT term, sum(q) AS v FROM q GROUP BY term)
SELECT term, rmse_before, rmse_after, gain, CASE WHEN v >= 0 THEN sqrt(v) / n_scored END AS se, n_scored FROM t JOIN v USING (term)"""


def tune_star_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut points between stars with the most exact hits on each user's latest rating, and their hits on new rows.

    Rounding to the nearest star misses more, as predictions lie closer together than ratings do.
    """
    d = LatestHeldOut(spark, folder)
    pred = F.round("pred", 9).alias("pred")
    held = d.stored_model(d.split("train"), "train", LAM_I, LAM_U).predict(d.split("validation")).select("rating", pred)
    new = regularized_predictions(d.history).select("rating", pred)
    cuts = fit_cuts(held)
    out = spark.createDataFrame(list(zip(STARS, cuts)), "star double, cut double")
    for name, rows in (("learn", held), ("new", new)):
        hits = with_star(rows, cuts).groupBy("star").agg(
            F.count("*").alias(f"n_{name}"), F.count(F.when(F.col("star") == F.col("rating"), 1)).alias(f"hits_{name}"))
        out = out.join(hits, "star", "left")
    return out.fillna(0, [f"{c}_{name}" for name in ("learn", "new") for c in ("n", "hits")])
