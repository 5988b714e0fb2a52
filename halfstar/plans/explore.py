"""Exploratory jobs over the valid ratings: counts, profiles, histograms,
rankings and per-genre and per-year breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions import genre_list
from halfstar.operators.effects import global_mean as mean_of
from halfstar.operators.profile import column_profile, genre_stats as genre_stats_op, histogram, key_counts
from halfstar.plans.common_sql import VALID_CTE
from halfstar.plans.context import RatingData

ACTIVE_MIN_N = 100
TOP_RATED_MIN_N = 100


def item_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Id and title of every catalog film that has valid ratings."""
    d = RatingData(spark, folder)
    rated = d.valid().select("item_id").distinct()
    return d.films().join(rated, "item_id", "left_semi").select("item_id", "title")


ITEM_TITLES_SQL = f"""WITH {VALID_CTE}
SELECT item_id, title FROM films WHERE item_id IN (SELECT item_id FROM valid)"""


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, distinct users and distinct films of the enriched rating
    table.  The catalog join keeps every row (film ids are unique), so the
    counts are taken on the rating log itself and the join is pruned away."""
    r = RatingData(spark, folder).ratings()
    return r.agg(
        F.count("*").alias("n_rows"),
        F.lit(6).cast("int").alias("n_columns"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items
FROM ratings r LEFT JOIN films f USING (item_id)"""


def approx_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates (1% relative standard
    error) of distinct users and films, in one pass."""
    r = RatingData(spark, folder).ratings()
    return r.agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("user_id", 0.01).alias("n_users"),
        F.approx_count_distinct("item_id", 0.01).alias("n_items"),
    )


def approx_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of rating and ts from a Greenwald-Khanna summary with rank
    error at most 0.001 n, in one pass."""
    v = RatingData(spark, folder).valid()
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    out = v.agg(
        F.percentile_approx(F.col("rating"), probs, 1000).alias("r"),
        F.percentile_approx(F.col("ts").cast("double"), probs, 1000).alias("t"),
    )
    return out.select(F.explode(F.array(
        F.struct(F.lit("rating").alias("column"), F.col("r").alias("q")),
        F.struct(F.lit("ts").alias("column"), F.col("t").alias("q")),
    )).alias("x")).select(
        "x.column",
        F.col("x.q")[0].cast("double").alias("q1"),
        F.col("x.q")[1].cast("double").alias("median"),
        F.col("x.q")[2].cast("double").alias("q3"),
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rating value occurs, most common first."""
    v = RatingData(spark, folder).valid()
    return v.groupBy("rating").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.asc("rating"))


RATING_DISTRIBUTION_SQL = f"""WITH {VALID_CTE}
SELECT rating, count(*) AS n FROM valid GROUP BY rating ORDER BY n DESC, rating"""


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid rating and the number of ratings it rests on."""
    v = RatingData(spark, folder).valid()
    return v.agg(F.avg("rating").alias("mu"), F.count("*").alias("n"))


GLOBAL_MEAN_SQL = f"WITH {VALID_CTE} SELECT avg(rating) AS mu, count(*) AS n FROM valid"


def genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: ratings, mean rating and mean minus the overall mean."""
    d = RatingData(spark, folder)
    v = d.valid()
    mu = mean_of(v)
    rated = v.join(d.films().select("item_id", "genres"), "item_id", "left")
    return genre_stats_op(rated, mu).select("genre", "n", "avg_rating", "norm_avg_rating")


GENRE_STATS_SQL = f"""WITH {VALID_CTE},
g AS (SELECT v.rating,
             CASE WHEN f.genres IS NULL OR f.genres = '' THEN [NULL]
                  ELSE list_distinct(string_split(f.genres, '|')) END AS gl
      FROM valid v LEFT JOIN films f USING (item_id)),
e AS (SELECT rating, unnest(CASE WHEN len(gl) = 0 THEN [NULL] ELSE gl END) AS genre FROM g)
SELECT genre, count(*) AS n, avg(rating) AS avg_rating,
       avg(rating) - (SELECT avg(rating) FROM valid) AS norm_avg_rating
FROM e GROUP BY genre ORDER BY n DESC, genre NULLS LAST"""


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the enriched valid ratings: range, exact interpolated
    quartiles, mean and NULL count."""
    d = RatingData(spark, folder)
    return column_profile(d.enriched_valid(), ["user_id", "item_id", "rating", "ts"], ["title", "genres"])


def _num_summary_sql(c: str) -> str:
    return (f"SELECT '{c}' AS column, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
            f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
            f"CAST(max({c}) AS DOUBLE) AS max, count(*) - count({c}) AS n_null FROM e")


COLUMN_SUMMARY_SQL = f"""WITH {VALID_CTE},
e AS (SELECT v.*, f.title, f.genres FROM valid v LEFT JOIN films f USING (item_id))
{' UNION ALL '.join(_num_summary_sql(c) for c in ['user_id', 'item_id', 'rating', 'ts'])}
UNION ALL SELECT 'title', NULL, NULL, NULL, NULL, NULL, NULL, count(*) - count(title) FROM e
UNION ALL SELECT 'genres', NULL, NULL, NULL, NULL, NULL, NULL, count(*) - count(genres) FROM e"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The six enriched valid ratings with the smallest (user, film)."""
    d = RatingData(spark, folder)
    top = d.valid().orderBy("user_id", "item_id").limit(6)
    return top.join(d.films(), "item_id", "left").select(
        "user_id", "item_id", "rating", "ts", "title", "genres").orderBy("user_id", "item_id")


PREVIEW_SQL = f"""WITH {VALID_CTE}
SELECT v.user_id, v.item_id, v.rating, v.ts, f.title, f.genres
FROM valid v LEFT JOIN films f USING (item_id) ORDER BY v.user_id, v.item_id LIMIT 6"""


def rare_items(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty films by title (code-point order, NULL last, then id)
    with exactly one valid rating, with that rating."""
    d = RatingData(spark, folder)
    once = d.valid().groupBy("item_id").agg(F.count("*").alias("n"), F.first("rating").alias("rating")) \
        .where(F.col("n") == 1)
    named = once.join(d.films().select("item_id", "title"), "item_id", "left")
    return named.orderBy(F.asc_nulls_last("title"), "item_id").limit(20).select("item_id", "title", "rating", "n")


RARE_ITEMS_SQL = f"""WITH {VALID_CTE},
once AS (SELECT item_id, min(rating) AS rating, count(*) AS n FROM valid GROUP BY item_id HAVING count(*) = 1)
SELECT o.item_id, f.title, o.rating, o.n FROM once o LEFT JOIN films f USING (item_id)
ORDER BY f.title COLLATE "binary" NULLS LAST, o.item_id LIMIT 20"""


def _active_means(d: RatingData, min_n: int) -> DataFrame:
    return d.valid().groupBy("user_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")).where(F.col("n") >= min_n)


def active_user_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of every user with at least 100 valid ratings."""
    return _active_means(RatingData(spark, folder), ACTIVE_MIN_N)


ACTIVE_USER_MEANS_SQL = f"""WITH {VALID_CTE}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY user_id
HAVING count(*) >= {ACTIVE_MIN_N}"""


# ---------------------------------------------------------------- histograms

def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings in half-star bins."""
    return histogram(RatingData(spark, folder).valid(), "rating", width=0.5)


def item_popularity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """log10 of ratings per film, in 30 bins."""
    c = key_counts(RatingData(spark, folder).valid(), "item_id").select(F.log10("n").alias("x"))
    return histogram(c, "x", bins=30)


def user_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """log10 of ratings per user, in 30 bins."""
    c = key_counts(RatingData(spark, folder).valid(), "user_id").select(F.log10("n").alias("x"))
    return histogram(c, "x", bins=30)


def user_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of active users, in 30 bins."""
    return histogram(_active_means(RatingData(spark, folder), ACTIVE_MIN_N), "mean_rating", bins=30)


def _hist_sql(values: str, bins: int | None, width: float | None = None) -> str:
    w = (f"{width}" if width is not None else
         f"(SELECT CASE WHEN max(x) = min(x) OR max(x) IS NULL THEN 1.0 "
         f"ELSE (max(x) - min(x)) / {bins - 1} END FROM h)")
    return f"""h AS ({values}), wd AS (SELECT CAST({w} AS DOUBLE) AS w)
SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, (CAST(ceil(x / w - 0.5) AS BIGINT) - 0.5) * w AS lo,
       (CAST(ceil(x / w - 0.5) AS BIGINT) + 0.5) * w AS hi, count(*) AS n
FROM h, wd WHERE x IS NOT NULL GROUP BY ALL"""


RATING_HISTOGRAM_SQL = f"WITH {VALID_CTE}, {_hist_sql('SELECT rating AS x FROM valid', None, 0.5)}"
ITEM_POPULARITY_HISTOGRAM_SQL = (
    f"WITH {VALID_CTE}, {_hist_sql('SELECT log10(count(*)) AS x FROM valid GROUP BY item_id', 30)}")
USER_ACTIVITY_HISTOGRAM_SQL = (
    f"WITH {VALID_CTE}, {_hist_sql('SELECT log10(count(*)) AS x FROM valid GROUP BY user_id', 30)}")
USER_MEAN_HISTOGRAM_SQL = (
    f"WITH {VALID_CTE}, "
    + _hist_sql(f"SELECT avg(rating) AS x FROM valid GROUP BY user_id HAVING count(*) >= {ACTIVE_MIN_N}", 30))


# ---------------------------------------------------------------- breakdowns

def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of valid ratings per UTC calendar year, with the share in half stars."""
    v = RatingData(spark, folder).valid()
    # Days since 1970 in UTC, whatever the session's time zone is.
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int"))).cast("int")
    return v.groupBy(year.alias("year")).agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.avg((F.col("rating") != F.floor("rating")).cast("double")).alias("half_share"),
    )


RATINGS_PER_YEAR_SQL = f"""WITH {VALID_CTE}
SELECT CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n,
       avg(rating) AS mean_rating, avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_share
FROM valid GROUP BY 1"""


def top_rated_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the highest mean among films with at least 100 valid ratings."""
    d = RatingData(spark, folder)
    per = d.valid().groupBy("item_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating")) \
        .where(F.col("n") >= TOP_RATED_MIN_N)
    order = [F.round("mean_rating", 9).desc(), F.col("item_id").asc()]
    top = per.orderBy(*order).limit(10).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.join(d.films().select("item_id", "title"), "item_id", "left").select(
        "rank", "item_id", "title", "n", "mean_rating")


TOP_RATED_FILMS_SQL = f"""WITH {VALID_CTE},
per AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY item_id
        HAVING count(*) >= {TOP_RATED_MIN_N}),
top AS (SELECT *, row_number() OVER (ORDER BY round(mean_rating, 9) DESC, item_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, t.item_id, f.title, t.n, t.mean_rating
FROM top t LEFT JOIN films f USING (item_id) WHERE rank <= 10"""


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: ratings, mean and lift over the user's own mean.

    Ratings are first summed per (user, genre list), then the lists are split;
    the user's own mean comes from a per-user aggregate joined back.
    """
    d = RatingData(spark, folder)
    rated = d.valid().join(d.films().select("item_id", "genres"), "item_id", "left")
    per_list = rated.groupBy("user_id", "genres").agg(F.count("*").alias("c"), F.sum("rating").alias("s"))
    exploded = per_list.select("user_id", F.explode(genre_list("genres")).alias("genre"), "c", "s")
    per_genre = exploded.groupBy("user_id", "genre").agg(
        F.sum("c").alias("n"), (F.sum("s") / F.sum("c")).alias("mean_rating"))
    user_mean = d.valid().groupBy("user_id").agg(F.avg("rating").alias("_m"))
    return per_genre.join(user_mean, "user_id").select(
        "user_id", "genre", "n", "mean_rating", (F.col("mean_rating") - F.col("_m")).alias("lift"))


USER_GENRE_AFFINITY_SQL = f"""WITH {VALID_CTE},
g AS (SELECT v.user_id, v.rating,
             CASE WHEN f.genres IS NULL OR f.genres = '' THEN [NULL]
                  ELSE list_distinct(string_split(f.genres, '|')) END AS gl
      FROM valid v LEFT JOIN films f USING (item_id)),
e AS (SELECT user_id, rating, unnest(gl) AS genre FROM g),
um AS (SELECT user_id, avg(rating) AS m FROM valid GROUP BY user_id)
SELECT e.user_id, genre, count(*) AS n, avg(rating) AS mean_rating, avg(rating) - min(um.m) AS lift
FROM e JOIN um USING (user_id) GROUP BY e.user_id, genre"""
