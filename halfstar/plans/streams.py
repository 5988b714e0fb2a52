"""Streaming jobs over the tables of one folder, run to completion over what
is available.  Their progress and outputs live in a folder named by the source's
path, so running a job again, in this application or a later one, reads only
what was added since.  Where files were replaced, it starts over."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.common_sql import NEW_ROWS_CTE, VALID_CTE
from halfstar.session import checkpoint_root, list_names, path_exists, write_new
from halfstar.sources import table_path
from halfstar.streaming.ingest import ingest_rating_stream
from halfstar.streaming.item_stats import run_item_stats_stream


def _folder(spark: SparkSession, name: str, source: str) -> str:
    """Where the stream keeps its progress on the files of ``source``.

    Each file that a run may read is noted with its size and time. Once a noted file is gone or changed, what was read
    is no longer what the table holds, and the stream starts over in a new folder.
    """
    root = f"{checkpoint_root(spark)}/halfstar-streams/{name}-{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path", "length", "modificationTime"))
    number = max((int(n) for n in list_names(spark, root) if n.isdigit()), default=0)
    if path_exists(spark, f"{root}/{number}/files"):
        noted = spark.read.parquet(f"{root}/{number}/files/*")
        if noted.join(files, files.columns, "left_anti").isEmpty():
            files = files.join(noted, files.columns, "left_anti")
        else:
            number += 1
    write_new(files, f"{root}/{number}/files/{uuid.uuid4().hex}")
    return f"{root}/{number}"


def streaming_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the raw rating export, read as a stream; rejected lines
    are kept in the same output under ``status = 'rejected'``."""
    source = table_path(folder, "rating_lines")
    base = _folder(spark, "rating_ingest", source)
    return ingest_rating_stream(spark, source, f"{base}/out", f"{base}/checkpoint")


STREAMING_RATING_INGEST_SQL = f"WITH {NEW_ROWS_CTE} SELECT * FROM new_rows"


def streaming_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-film count and mean of valid ratings, maintained over the rating log read as a stream."""
    source = table_path(folder, "ratings")
    base = _folder(spark, "film_stats", source)
    return run_item_stats_stream(spark, source, base, f"{base}/checkpoint")


STREAMING_ITEM_STATS_SQL = f"""WITH {VALID_CTE}
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY item_id"""
