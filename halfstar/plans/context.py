"""Shared inputs of the jobs: the source tables of one folder and the derived
tables built from them (valid ratings, splits, folds, tuned strengths).

Derived tables are written to the workspace once and read back by every job
that needs them, which keeps plans short and lets stopped jobs resume.

Tables with a row per rating or per user lie in buckets of users.  There are
nearly as many users as ratings, so what is joined or summed by user would
otherwise shuffle everything each time.  The buckets grow in number, not in
size, with the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.cleaning import clean_ratings, tasks_for, upsert_ratings
from halfstar.operators.effects import EffectModel, global_mean
from halfstar.operators.splits import assign_folds, holdout_split, in_one_fold, latest_holdout, nested_split, with_scoring_flag
from halfstar.session import Buckets, Workspace, checkpoint_root
from halfstar.sources import (
    parse_rating_lines,
    read_films_table,
    read_lines_table,
    read_ratings_table,
    table_path,
)

# Defaults of the modelling jobs.
SPLIT_P = 0.1
SEED = 1
FOLDS = 3
LAM_I = 2.0
LAM_U = 5.0


class RatingData:
    """The tables of one folder and what is derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._memo: dict = {}
        self.ws = self.tables_of("ratings")

    def tables_of(self, *sources: str) -> Workspace:
        """Where tables derived from these source tables, and no others, are stored."""
        if sources not in self._memo:
            self._memo[sources] = Workspace(self.spark, [table_path(self.folder, t) for t in sources])
        return self._memo[sources]

    # source tables
    def ratings(self) -> DataFrame:
        return read_ratings_table(self.spark, self.folder)

    def films(self) -> DataFrame:
        return read_films_table(self.spark, self.folder)

    def rating_lines(self) -> DataFrame:
        return read_lines_table(self.spark, table_path(self.folder, "rating_lines"))

    def film_lines(self) -> DataFrame:
        return read_lines_table(self.spark, table_path(self.folder, "film_lines"))

    def by_user(self) -> Buckets:
        """How tables with the users of the rating log are stored."""
        if "by_user" not in self._memo:
            self._memo["by_user"] = Buckets("user_id", tasks_for(self.ratings()))
        return self._memo["by_user"]

    # derived tables
    def parsed_rating_lines(self) -> DataFrame:
        """All raw rating lines with parse results, stored by ``status``
        (``accepted`` or ``rejected``) so each side is read by partition pruning."""
        def build():
            p = parse_rating_lines(self.rating_lines())
            status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
            return p.select("line", "user_id", "item_id", "rating", "ts", "reason", status.alias("status"))
        return self.tables_of("rating_lines").table("parsed_rating_lines", build, partition_by=["status"])

    def new_rows(self) -> DataFrame:
        """Accepted rows of the raw export: the newly received ratings."""
        return self.parsed_rating_lines().where(F.col("status") == "accepted").select("user_id", "item_id", "rating", "ts")

    def valid(self) -> DataFrame:
        buckets = self.by_user()
        return self.ws.table("valid_ratings", lambda: clean_ratings(self.ratings(), buckets.count), buckets=buckets)

    def enriched_valid(self) -> DataFrame:
        return self.valid().join(self.films(), "item_id", "left").select(
            "user_id", "item_id", "rating", "ts", "title", "genres")

    def outer_split(self) -> DataFrame:
        return self.ws.table("holdout_split", lambda: holdout_split(self.valid(), SPLIT_P, SEED),
                             buckets=self.by_user(), p=SPLIT_P, seed=SEED)

    def nested(self) -> DataFrame:
        return self.ws.table("nested_split", lambda: nested_split(self.outer_split(), SPLIT_P, SEED),
                             buckets=self.by_user(), p=SPLIT_P, seed=SEED)

    def split(self, name: str) -> DataFrame:
        return self.nested().where(F.col("split") == name).drop("split")

    def folds(self) -> DataFrame:
        """Train rows with ``fold`` and the ``scoring`` flag of cross-validation."""
        buckets = self.by_user()

        def build():
            train = self.split("train").select("user_id", "item_id", "rating")
            return assign_folds(train, FOLDS, SEED).repartition(buckets.count, buckets.key)
        rows = self.ws.table("fold_rows", build, buckets=buckets, k=FOLDS, seed=SEED)
        films = self.ws.table("in_one_fold", lambda: in_one_fold(rows, "item_id"), k=FOLDS, seed=SEED, key="item_id")
        return with_scoring_flag(rows, in_one_fold(rows, "user_id"), films)

    def train_mean(self) -> float:
        if "mu_train" not in self._memo:
            self._memo["mu_train"] = global_mean(self.split("train"))
        return self._memo["mu_train"]

    def full_model(self, lam_i: float = LAM_I, lam_u: float = LAM_U) -> EffectModel:
        """Film and user effects fitted on all valid ratings, stored for reuse."""
        key = ("full", lam_i, lam_u)
        if key not in self._memo:
            self._memo[key] = self.stored_model(self.valid(), "full", lam_i, lam_u)
        return self._memo[key]

    def merged(self) -> DataFrame:
        """Valid ratings after the newly received ones were merged in."""
        buckets = self.by_user()
        return self.tables_of("ratings", "rating_lines").table(
            "ratings_merged", lambda: upsert_ratings(self.valid(), self.new_rows(), buckets.count), buckets=buckets)

    def stored_model(self, train: DataFrame, tag: str, lam_i: float, lam_u: float, ws: Workspace | None = None) -> EffectModel:
        """Fit ``b_i`` then ``b_u`` on ``train`` and write both tables."""
        ws = ws or self.ws
        mu = global_mean(train)
        m = EffectModel(mu)
        m = m.add(train, "item_id", lam_i, "b_i")
        b_i = ws.table(f"{tag}_item_effects", lambda: m.table("b_i"), lam=lam_i)
        m = EffectModel(mu, [(["item_id"], "b_i", b_i)])
        m = m.add(train, "user_id", lam_u, "b_u")
        b_u = ws.table(f"{tag}_user_effects", lambda: m.table("b_u"), buckets=self.by_user(), lam_i=lam_i, lam_u=lam_u)
        return EffectModel(mu, [(["item_id"], "b_i", b_i), (["user_id"], "b_u", b_u)])


class LatestHeldOut(RatingData):
    """The same tables with each user's latest rating as ``validation`` and all others as ``train``.

    What is fitted on these splits is stored apart from what the random draw gives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = RatingData(spark, folder)
        self.ws = Workspace(spark, self.ws.inputs, f"{checkpoint_root(spark)}/halfstar-tables/latest-held-out")

    def valid(self) -> DataFrame:
        return self.history.valid()

    def nested(self) -> DataFrame:
        def build():
            split = F.when(F.col("split") == "dev", "train").otherwise(F.col("split"))
            return latest_holdout(self.valid()).withColumn("split", split)
        return self.ws.table("split", build, buckets=self.by_user())
