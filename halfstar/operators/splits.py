"""Repeatable stratified holdouts and k-fold plans.

Draws depend only on a seed and the row's values: each row gets the MD5 of
``salt:seed:user:item`` and rows are ordered by (hash, user, item).

* A holdout takes exactly ``ceil(p n)`` rows of each stratum.  It needs only
  the hash threshold of each stratum, found from counts per hash prefix (a
  partial aggregate) and a rank over the rows of one prefix bucket; the facts
  are never sorted or shuffled for the draw.
* A fold plan needs every row's global rank.  Rows are shuffled by hash
  prefix (uniform, so no skew), ranked inside their bucket, and offset by the
  running count of the buckets before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import draw_hash
from halfstar.operators.cleaning import TASK_ROWS
from halfstar.operators.quantiles import exact_quantiles

KEYS = ["user_id", "item_id"]


def prefix_digits(n: int, rows_per_bucket: int = 200_000) -> int:
    """Hex digits of hash prefix so that buckets hold about ``rows_per_bucket`` rows."""
    if n <= rows_per_bucket:
        return 1
    return max(1, min(5, math.ceil(math.log(n / rows_per_bucket, 16))))


def quartile_cuts(df: DataFrame, target: str) -> tuple[list[float], int]:
    """Distinct quartile cut points above the minimum (right-closed bins), and
    the number of non-NULL values."""
    q = exact_quantiles(df, target, [0.25, 0.5, 0.75])
    if q["n"] == 0:
        return [], 0
    lo = q["min"]
    return sorted({v for v in q["quantiles"] if v > lo}), q["n"]


def stratum_of(target: str, cuts: list[float]) -> F.Column:
    s = F.lit(0)
    for c in cuts:
        s = s + F.when(F.col(target) > F.lit(c), 1).otherwise(0)
    return s.cast("int")


def draw_holdout(df: DataFrame, p: float, seed: int, salt: str, target: str = "rating",
                 keys: list[str] = KEYS, stratify: bool = True) -> DataFrame:
    """Add ``held``: exactly ``ceil(p n)`` rows of each quartile stratum of ``target``.

    The strata (at most four) each need one threshold in hash order.  Counts
    per (stratum, hash prefix) locate the prefix bucket holding each
    threshold, the rows of those buckets alone are ranked, and the thresholds
    come back as at most four literals: the draw itself is then a filter.
    """
    cuts, total = quartile_cuts(df, target) if stratify else ([], df.count())
    d = prefix_digits(total)
    rows = df.select("*", stratum_of(target, cuts).alias("_s"), draw_hash(salt, seed, *keys).alias("_h"))
    rows = rows.withColumn("_b", F.substring("_h", 1, d))
    counts = rows.groupBy("_s", "_b").agg(F.count("*").alias("c"))
    # Running count per stratum over at most 4 * 16^d bucket rows.
    w = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("cum", F.sum("c").over(w))
              .withColumn("n_s", F.sum("c").over(Window.partitionBy("_s")))
              .withColumn("k", F.ceil(F.col("n_s") * F.lit(str(p)).cast("decimal(20,10)")).cast("bigint")))
    boundary = counts.where((F.col("cum") - F.col("c") < F.col("k")) & (F.col("cum") >= F.col("k"))) \
        .select("_s", "_b", (F.col("k") - (F.col("cum") - F.col("c"))).alias("r")).collect()
    order = [F.col("_h")] + [F.col(k) for k in keys]
    held = F.lit(False)
    if boundary:
        in_edge = F.lit(False)
        rank_of = F.lit(None)
        for b in boundary:
            here = (F.col("_s") == b["_s"]) & (F.col("_b") == b["_b"])
            in_edge = in_edge | here
            rank_of = F.when(here, F.lit(b["r"])).otherwise(rank_of)
        edge = rows.where(in_edge).withColumn("_r", rank_of).withColumn(
            "_rn", F.row_number().over(Window.partitionBy("_s").orderBy(*order)))
        types = dict(rows.dtypes)
        for t in edge.where(F.col("_rn") == F.col("_r")).select("_s", "_h", *keys).collect():
            limit = F.struct(F.lit(t["_h"]).alias("_h"), *[F.lit(t[k]).cast(types[k]).alias(k) for k in keys])
            held = held | ((F.col("_s") == t["_s"]) & (F.struct(*order) <= limit))
    return rows.withColumn("held", held).drop("_s", "_h", "_b")


def _occurring(df: DataFrame, held: str) -> tuple[DataFrame, DataFrame]:
    """The rows not held, and the held ones with ``user_outside`` and ``item_outside``: whether the user and the film
    occur among the rows not held.

    Only the held rows, a small share, are shuffled to meet the keys; all others stay where they are.
    """
    rest, drawn = df.where(~F.col(held)), df.where(held)
    for key in KEYS:
        known = rest.select(key).distinct()
        drawn = drawn.join(known.withColumn(f"{key[:4]}_outside", F.lit(True)), key, "left")
    return rest, drawn.fillna(False, ["user_outside", "item_outside"])


def repair_holdout(df: DataFrame, held: str = "held") -> DataFrame:
    """Label rows ``dev`` / ``validation``: a held row stays held only when its
    user and its film both occur among the rows not held; no row is lost."""
    rest, drawn = _occurring(df, held)
    kept = [c for c in df.columns if c != held]
    label = F.when(F.col("user_outside") & F.col("item_outside"), "validation").otherwise("dev")
    return rest.select(*kept, F.lit("dev").alias("split")).unionByName(drawn.select(*kept, label.alias("split")))


def latest_holdout(df: DataFrame) -> DataFrame:
    """Label rows ``dev`` / ``validation``: each user with at least two ratings
    holds out the latest one (NULL ``ts`` oldest, ties to the larger film id),
    and it stays held only when its film occurs among the rows not held.

    ``df`` has one row per user and film. Where it is stored in buckets of
    users, its rows are not shuffled.
    """
    dated = df.select(*KEYS, "ts").groupBy("user_id", "ts").agg(
        F.max("item_id").alias("item_id"), F.count("*").alias("n"))
    latest = dated.groupBy("user_id").agg(
        F.coalesce(F.max_by("item_id", "ts"), F.max("item_id")).alias("item_id"), F.sum("n").alias("n")).where("n >= 2")
    outside = df.groupBy("item_id").agg(F.count("*").alias("all")).join(
        latest.groupBy("item_id").agg(F.count("*").alias("held")), "item_id", "left").where(F.col("all") > F.coalesce("held", F.lit(0)))
    held = latest.join(outside, "item_id", "left_semi").select("user_id", F.col("item_id").alias("_latest"))
    label = F.when(F.col("item_id") == F.col("_latest"), "validation").otherwise("dev")
    return df.join(held, "user_id", "left").select(*df.columns, label.alias("split"))


def repair_inner(df: DataFrame, held: str = "held") -> DataFrame:
    """Label rows ``train`` / ``test`` / ``dropped``: a held row with an unseen
    film returns to train; of the rest, one whose user is unseen is dropped."""
    rest, drawn = _occurring(df, held)
    kept = [c for c in df.columns if c != held]
    label = F.when(~F.col("item_outside"), "train").when(F.col("user_outside"), "test").otherwise("dropped")
    return rest.select(*kept, F.lit("train").alias("split")).unionByName(drawn.select(*kept, label.alias("split")))


def holdout_split(valid: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Development set and a validation set whose users and films occur in it."""
    return repair_holdout(draw_holdout(valid, p, seed, "outer"))


def nested_split(outer: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Split the ``dev`` rows of ``outer`` into train / test / dropped."""
    dev = outer.where(F.col("split") == "dev").drop("split")
    inner = repair_inner(draw_holdout(dev, p, seed, "inner"))
    return inner.unionByName(outer.where(F.col("split") == "validation"))


def assign_folds(df: DataFrame, k: int = 3, seed: int = 1, keys: list[str] = KEYS) -> DataFrame:
    """Add ``fold`` in 1..k: ``(rank - 1) % k + 1`` over the hash order, so
    sizes differ by at most one and the larger folds have the smaller numbers."""
    h, n = draw_hash("fold", seed, *keys), df.count()
    bucket = F.substring(h, 1, prefix_digits(n))
    counts = df.groupBy(bucket.alias("_b")).agg(F.count("*").alias("c"))
    # At most 16^d bucket rows, so a single ordered window over them is small.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_b", (F.sum("c").over(w) - F.col("c")).alias("_off"))
    order = [F.col("_h")] + [F.col(x) for x in keys]
    # The hash is longer than the row, so it is computed again after the shuffle.
    # The tasks grow in number with the rows, so none has more to sort than fits into memory.
    rows = df.repartition(max(1, -(-n // TASK_ROWS)), bucket).select("*", bucket.alias("_b"), h.alias("_h"))
    ranked = rows.join(F.broadcast(offsets), "_b").withColumn(
        "_rank", F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k + 1).cast("int")).drop("_h", "_b", "_off", "_rank")


def in_one_fold(folds: DataFrame, key: str) -> DataFrame:
    """The users or films whose rows all lie in the same fold."""
    return folds.groupBy(key).agg(F.min("fold").alias("lo"), F.max("fold").alias("hi")).where("lo = hi").select(key)


def with_scoring_flag(folds: DataFrame, users: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``scoring``: the row's user and its film both occur in another fold.

    ``users`` and ``films`` are those of one fold, as from :func:`in_one_fold`. Such films are few as a rule; where they
    come from a stored table, Spark sees that and sends them to the rows.
    """
    out = folds.join(users.withColumn("_u", F.lit(True)), "user_id", "left").join(films.withColumn("_i", F.lit(True)), "item_id", "left")
    return out.withColumn("scoring", F.col("_u").isNull() & F.col("_i").isNull()).drop("_u", "_i")
