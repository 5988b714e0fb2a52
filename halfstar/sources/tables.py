"""Readers for the tables of a rating service stored as Parquet in one folder.

``ratings``       user_id, item_id, rating, ts    the typed rating log
``films``         item_id, title, genres          the film catalog
``rating_lines``  line                            raw ``user::item::rating::ts`` export
``film_lines``    line                            raw ``item::title::genres`` export
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

FILMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "ratings")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA])


def read_films_table(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "films")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILMS_SCHEMA])


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines with their position in file order.

    ``pos`` is (file name, row index inside the file) taken from Parquet's
    hidden metadata, so "first line in file order" is exact however the scan
    is split into tasks.
    """
    df = spark.read.parquet(path)
    return df.select(
        F.col("line"),
        F.struct(F.col("_metadata.file_name").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("pos"),
    )


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of UTF-8 text files as ``line``, with their position ``pos`` in the order of the files' paths.

    A line ends at a line feed, a carriage return or both together. Large files are read in ranges by several tasks;
    the file, the start of the range and the place in it order the lines as they stand, however the files are cut.
    """
    return spark.read.text(list(paths)).select(
        F.col("value").alias("line"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                 F.monotonically_increasing_id().alias("row")).alias("pos"))
