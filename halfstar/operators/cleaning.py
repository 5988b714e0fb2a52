"""From the raw rating log to valid ratings.

Valid ratings are the rows with a non-NULL on-scale score, reduced to one row
per (user, film): the one with the greatest ``ts`` (a NULL ``ts`` is older
than any value), then the larger score.  Pairs are near-unique, so summing
them up before the shuffle would only cost memory: the rows are shuffled once,
by user, and reduced by hash aggregates over plain numbers.  A task holds one
row per film of its users, and what is written lies together by user, which
keeps later sums per user small before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import on_scale

KEYS = ["user_id", "item_id"]
TASK_ROWS = 500_000     # rows that a task reduces on average, so its memory doesn't grow with the log


def latest_key() -> F.Column:
    """Orders rows by (ts known, ts, rating): a NULL ts sorts below any value."""
    return F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.coalesce(F.col("ts"), F.lit(0)).alias("ts0"),
        F.col("rating").alias("r"),
    )


def tasks_for(rows: DataFrame) -> int:
    """How many tasks reduce these rows by user."""
    return max(1, -(-rows.count() // TASK_ROWS))


def latest_per_pair(rows: DataFrame, keys: list[str] = KEYS, tasks: int | None = None) -> DataFrame:
    """The latest row per key, by the rule above, as ``keys + rating, ts``."""
    tasks = tasks or tasks_for(rows)
    return _latest(rows.select(*keys, "rating", "ts").repartition(tasks, keys[0]), keys)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    best = (rows.groupBy(*keys, "ts").agg(F.max("rating").alias("rating"))
            .groupBy(*keys).agg(F.max_by("rating", "ts").alias("r"), F.max("rating").alias("undated"), F.max("ts").alias("ts")))
    # Without any known ``ts`` there is one row, that of the NULL.
    return best.select(*keys, F.coalesce("r", "undated").alias("rating"), "ts")


def clean_ratings(ratings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Valid ratings: one current on-scale rating per user and film."""
    return latest_per_pair(ratings.where(on_scale("rating")), tasks=tasks)


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rows whose score is NULL or off the scale, with the reason."""
    reason = F.when(F.col("rating").isNull(), F.lit("null rating")).otherwise(F.lit("rating off scale"))
    return ratings.where(~on_scale("rating")).select("*", reason.alias("reason"))


def removed_rows(ratings: DataFrame, valid: DataFrame) -> DataFrame:
    """Raw rows with no equal row among the valid ones, NULL equal to NULL.

    Every copy of a matched row disappears.  Valid rows are unique per
    (user, film), so the anti join can hash on those two never-NULL keys and
    compare score and ts null-safely.
    """
    r, v = ratings.alias("r"), valid.alias("v")
    cond = (
        (F.col("r.user_id") == F.col("v.user_id"))
        & (F.col("r.item_id") == F.col("v.item_id"))
        & F.col("r.rating").eqNullSafe(F.col("v.rating"))
        & F.col("r.ts").eqNullSafe(F.col("v.ts"))
    )
    return r.join(v, cond, "left_anti").select("r.user_id", "r.item_id", "r.rating", "r.ts")


def rerating_history(ratings: DataFrame) -> DataFrame:
    """First and latest rating of every pair rated more than once.

    Rows with an on-scale score and a known ``ts`` count; exact copies count
    once.  On equal ``ts`` the larger score is the latest and the smaller the
    first.
    """
    rows = ratings.where(on_scale("rating") & F.col("ts").isNotNull()).dropDuplicates(
        ["user_id", "item_id", "rating", "ts"]
    )
    agg = rows.groupBy(*KEYS).agg(
        F.count("*").alias("n_ratings"),
        F.min(F.struct("ts", "rating")).alias("first"),
        F.max(F.struct("ts", "rating")).alias("last"),
    )
    return agg.where(F.col("n_ratings") >= 2).select(
        *KEYS,
        "n_ratings",
        F.col("first.ts").alias("first_ts"),
        F.col("first.rating").alias("first_rating"),
        F.col("last.ts").alias("last_ts"),
        F.col("last.rating").alias("last_rating"),
    )


def upsert_ratings(current: DataFrame, new_rows: DataFrame, tasks: int) -> DataFrame:
    """Merge new rows into a rating table by (user, film), keeping the latest
    valid rating.  The rule is a maximum, so merging the same rows again, or
    after a partial earlier merge, gives the same table.

    Where ``current`` is stored in ``tasks`` buckets of users, only the new
    rows are shuffled, to the buckets of their users."""
    cols = [*KEYS, "rating", "ts"]
    new = new_rows.select(*cols).where(on_scale("rating")).repartition(tasks, KEYS[0])
    return _latest(current.select(*cols).where(on_scale("rating")).unionByName(new), KEYS)
