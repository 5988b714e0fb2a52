"""Per-film rating counts and means kept current over a streamed rating log.

A later re-rating replaces the earlier one and exact repeats count once.  Each
micro-batch is reduced to one valid rating per (user, film) and added to a
stored table of received ratings.  Joined to what earlier batches stored for
the same pairs, it gives the change of each film's count and sum, and these
changes give the next version of the film statistics.

Both tables are written once per batch under the batch's number, so a batch
that runs again after a restart counts no row twice.  Late rows need no
watermark: the latest-ts rule decides, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.cleaning import KEYS, clean_ratings, latest_key
from halfstar.session import list_names, path_exists, remove_folder, write_new
from halfstar.sources import RATINGS_SCHEMA
from halfstar.streaming.files import FILES_PER_BATCH, file_stream

STATS_SCHEMA = "item_id long, n long, s double"


def _batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches whose table under ``root`` is complete."""
    names = [n[2:] for n in list_names(spark, root) if n.startswith("v=")]
    return sorted(int(n) for n in names if n.isdigit() and path_exists(spark, f"{root}/v={n}/_SUCCESS"))


def stat_changes(received: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per film: by how much ``received`` changes the number ``n`` and the sum ``s`` of current ratings.

    ``received`` has one row per (user, film), ``earlier`` any number.
    """
    before = earlier.join(received.select(*KEYS), KEYS, "left_semi")
    rows = received.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
    pairs = rows.groupBy(*KEYS).agg(F.max(latest_key()).alias("now"), F.max(F.when(~F.col("new"), latest_key())).alias("old"))
    return pairs.groupBy("item_id").agg(
        F.count_if(F.col("old").isNull()).alias("n"),
        F.sum(F.col("now.r") - F.coalesce(F.col("old.r"), F.lit(0.0))).alias("s"))


def _merge_batch(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    made: list[str] = []

    def merge(batch: DataFrame, number: int) -> None:
        write_new(clean_ratings(batch), f"{root}/ratings/v={number}")
        received = spark.read.schema(RATINGS_SCHEMA).parquet(f"{root}/ratings/v={number}")
        past = [f"{root}/ratings/v={v}" for v in _batches(spark, f"{root}/ratings") if v < number]
        earlier = spark.read.schema(RATINGS_SCHEMA).parquet(*past) if past else received.limit(0)
        stats = stat_changes(received, earlier)
        versions = [v for v in _batches(spark, f"{root}/stats") if v < number]
        if versions:
            stats = spark.read.schema(STATS_SCHEMA).parquet(f"{root}/stats/v={versions[-1]}").unionByName(stats)
        path = f"{root}/stats/v={number}"
        if write_new(stats.groupBy("item_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), path):
            # The versions that this run made before are of no more use.
            while made:
                remove_folder(spark, made.pop())
            made.append(path)

    return merge


def run_item_stats_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process everything available now; return ``item_id, n, mean_rating``."""
    stream = file_stream(spark, RATINGS_SCHEMA, source, files_per_batch)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_merge_batch(spark, root)).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_item_stats(spark, f"{root}/stats")


def latest_item_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    versions = _batches(spark, stats_root)
    if not versions:
        return spark.createDataFrame([], "item_id long, n long, mean_rating double")
    st = spark.read.schema(STATS_SCHEMA).parquet(f"{stats_root}/v={versions[-1]}")
    return st.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"))
