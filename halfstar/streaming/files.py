"""File stream sources for tables stored as one file or as a folder of files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import is_folder

# Enough for few micro-batches over a long log, and few enough for one batch to be planned at once.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, schema: StructType, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet rows of ``source`` as a stream, ``files_per_batch`` files per micro-batch.

    A file stream watches a folder; a table stored as a single file is read by
    watching its folder for files of that name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, source):
        folder, name = posixpath.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
