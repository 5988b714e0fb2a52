"""The effect model replayed over time: each month's ratings are predicted from all earlier ones.

A film's effect as of a month follows from its running sum and count, which change only in months in which it is rated.
A user's effect needs the effects, as of the same month, of the films that the user had rated before. So each month
costs the histories of the users who rate in it, not a fit over all earlier ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.metrics import rmse_col


def month_of(ts: Column) -> Column:
    """Months since 1970 in UTC of epoch seconds, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ts / 86400).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    return F.make_date((F.floor(month / 12) + 1970).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def film_effects_by_month(rows: DataFrame, totals: DataFrame, lam: float) -> DataFrame:
    """``item_id, month, b_i``: each film's shrunken effect as of every month after its first rating."""
    past = Window.partitionBy("item_id").orderBy("month")  # one row for each month, however popular the film
    states = (rows.groupBy("item_id", "month").agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
              .withColumn("s", F.sum("s").over(past)).withColumn("n", F.sum("n").over(past))
              .withColumn("until", F.lead("month").over(past)))
    last = totals.agg(F.max("month")).first()[0]
    held = states.withColumn("until", F.coalesce("until", F.lit(last))).where(F.col("until") > F.col("month"))
    each = held.select("item_id", "s", "n", F.explode(F.sequence(F.col("month") + 1, F.col("until"))).alias("month"))
    return each.join(F.broadcast(totals.select("month", "mu")), "month").select(
        "item_id", "month", ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + lam)).alias("b_i"))


def monthly_backtest(ratings: DataFrame, lam_i: float, lam_u: float) -> DataFrame:
    """Per month with ratings: the error on its ratings of the model fitted on all earlier months.

    ``ratings`` has one row per user and film, with ``ts`` in epoch seconds. Returns ``month`` (its first day),
    ``n_train``, ``n_scored``, ``n_unscored`` (the user or the film was not rated before), ``rmse``, and ``rmse_mean``,
    the error of the mean rating alone on the same rows.
    """
    rows = ratings.select("user_id", "item_id", "rating", month_of(F.col("ts")).alias("month"))
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    monthly = rows.groupBy("month").agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    totals = monthly.select("month", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_train"),
                            (F.sum("s").over(past) / F.sum("n").over(past)).alias("mu")).checkpoint()
    films = film_effects_by_month(rows, totals, lam_i).checkpoint()

    # Each rating counts again in every later month in which its user rates something.
    active = rows.groupBy("user_id").agg(F.collect_set("month").alias("active"))
    later = rows.join(active, "user_id").select(
        "user_id", "item_id", "rating", F.explode(F.filter("active", lambda m: m > F.col("month"))).alias("month"))
    rest = F.col("rating") - F.col("mu") - F.col("b_i")
    users = (later.join(films, ["item_id", "month"]).join(F.broadcast(totals), "month")
             .groupBy("user_id", "month").agg((F.sum(rest) / (F.count("*") + lam_u)).alias("b_u")))

    scored = (rows.join(films, ["item_id", "month"], "left").join(users, ["user_id", "month"], "left")
              .join(F.broadcast(totals), "month")
              .withColumn("pred", F.col("mu") + F.col("b_i") + F.col("b_u"))
              .withColumn("mean", F.when(F.col("pred").isNotNull(), F.col("mu"))))
    known = F.count("pred")
    return scored.groupBy("month", "n_train").agg(
        known.alias("n_scored"), (F.count("*") - known).alias("n_unscored"), rmse_col("pred", "rating").alias("rmse"),
        rmse_col("mean", "rating").alias("rmse_mean")).withColumn("month", first_day(F.col("month")))
