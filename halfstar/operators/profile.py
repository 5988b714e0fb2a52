"""Descriptive tables of a rating log: counts, profiles, histograms, rankings.

Charts are expressed as the tables behind them.  Every aggregate is a
grouped aggregate with map-side partial aggregation; orderings that feed a
limit carry a total order so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import centered_bin, genre_list
from halfstar.operators.quantiles import exact_quantiles_many


def histogram(values: DataFrame, col: str, bins: int | None = None, width: float | None = None) -> DataFrame:
    """Centered, right-closed bins: bin ``k`` holds ``(k-0.5)w < x <= (k+0.5)w``.

    With ``bins`` the width is ``(max - min) / (bins - 1)``, or 1 for a
    constant column.  Returns the non-empty bins as ``bin, lo, hi, n``.
    """
    x = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    if width is None:
        lo, hi = x.agg(F.min("x"), F.max("x")).first()
        if lo is None:
            width = 1.0
        elif hi == lo:
            width = 1.0
        else:
            width = (hi - lo) / (bins - 1)
    w = F.lit(float(width))
    counts = x.groupBy(centered_bin("x", width).alias("bin")).agg(F.count("*").alias("n"))
    return counts.select(
        "bin",
        ((F.col("bin") - F.lit(0.5)) * w).alias("lo"),
        ((F.col("bin") + F.lit(0.5)) * w).alias("hi"),
        "n",
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n"))


def genre_stats(rated: DataFrame, mu: float, genres: str = "genres") -> DataFrame:
    """Per genre: ratings, mean and mean minus ``mu``; largest genre first.

    Aggregates by the whole genre string first (one row per distinct list),
    then splits the few lists and re-aggregates, so only the small table is
    exploded.  A rating counts once per distinct genre in its list.
    """
    per_list = rated.groupBy(genres).agg(F.count("*").alias("c"), F.sum("rating").alias("s"))
    exploded = per_list.select(F.explode(genre_list(genres)).alias("genre"), "c", "s")
    out = exploded.groupBy("genre").agg(F.sum("c").alias("n"), (F.sum("s") / F.sum("c")).alias("avg_rating"))
    return out.withColumn("norm_avg_rating", F.col("avg_rating") - F.lit(mu)).orderBy(
        F.desc("n"), F.asc_nulls_last("genre"))


def column_profile(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """One row per column: min, q1, median, mean, q3, max and NULL count.

    Quartiles are exact and interpolated; text columns get only the NULL count.
    """
    spark = df.sparkSession
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric + text]).first()
    rows = []
    qs = exact_quantiles_many(df, numeric, [0.25, 0.5, 0.75]) if numeric else {}
    for c in numeric:
        q = qs[c]
        q1, med, q3 = q["quantiles"]
        rows.append((c, _f(q["min"]), _f(q1), _f(med), _f(q["mean"]), _f(q3), _f(q["max"]), int(nulls[c])))
    for c in text:
        rows.append((c, None, None, None, None, None, None, int(nulls[c])))
    schema = ("column string, min double, q1 double, median double, mean double, q3 double, "
              "max double, n_null bigint")
    return spark.createDataFrame(rows, schema)


def _f(v):
    return None if v is None else float(v)


def rank_top(df: DataFrame, score: str, n: int = 10, descending: bool = True, key: str = "item_id",
             digits: int = 9) -> DataFrame:
    """The ``n`` first rows by ``round(score, digits)`` then ``key``, with ``rank``.

    Planned as a distributed top-k (``TakeOrderedAndProject``), not a sort.
    """
    r = F.round(F.col(score), digits)
    order = [r.desc() if descending else r.asc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def shrinkage(raw: DataFrame, reg: DataFrame) -> DataFrame:
    """Raw and shrunken film effect side by side with ``sqrt(n)``."""
    return raw.select("item_id", F.col("b_i").alias("original"), "n").join(
        reg.select("item_id", F.col("b_i").alias("regularized")), "item_id"
    ).select("item_id", "original", "regularized", F.sqrt("n").alias("sqrt_n"))
