"""A set of query vectors against all vectors of a table, tile by tile.

Both sides are dealt to tiles by a hash of the id. Each pair of a query tile and a row tile is one group of its own,
so a group's memory is bounded whatever the size of the tables, and no key gathers more rows than another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 8192


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """Columns ``id``, ``vector`` and, if asked for, ``label`` of the rows that have all of them.

    A vector with a null or non-finite component is not usable. Of rows that share an id, the one with the least
    label and vector counts.
    """
    def finite(x: Column) -> Column:  # Spark orders NaN after infinity
        return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))

    values = [F.col(f"`{label_col}`").alias("label")] if label_col else []
    rows = df.select(F.col(f"`{id_col}`").alias("id"), *values, F.col(f"`{vector_col}`").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    if label_col:
        rows = rows.where(F.col("label").isNotNull())
    rest = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*rest)).alias("row")).select("id", *[F.col(f"row.{c}").alias(c) for c in rest])


def each_tile(queries: DataFrame, rows: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The rows that ``function`` returns for every pair of a tile of ``queries`` and a tile of ``rows``.

    Both tables have a column ``id``. They are counted first, so they should be stored.
    """
    parts = [max(1, -(-df.count() // TILE_ROWS)) for df in (queries, rows)]

    def dealt(df: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return df.withColumn(own_name, F.pmod(F.xxhash64("id"), F.lit(own))).withColumn(
            other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))

    left = dealt(queries, parts[0], "query_tile", parts[1], "row_tile")
    right = dealt(rows, parts[1], "row_tile", parts[0], "query_tile")
    tile = ["query_tile", "row_tile"]
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(function, schema)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix in double precision; shorter ones end in zeros."""
    column = vectors.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def widest(*vectors: pa.ChunkedArray) -> int:
    """The greatest length of a vector, at least 1."""
    return max([1, *(int(v.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for v in vectors if len(v))])


def first_of_each(query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` entries of each query with the highest scores, ties to the smaller id, in that order."""
    order = np.lexsort((ids, -score, query))
    if not len(order):
        return order
    of = query[order]
    starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
    place = np.arange(len(of)) - np.repeat(starts, np.diff(np.append(starts, len(of))))
    return order[place < count]
