"""Nearest vectors by inner product: coarse products rule out most pairs, exact ones decide the rest.

Vectors are rounded to 8-bit integers with a scale of their own. The product of two rounded tiles gives every inner
product to within a bound that follows from the rounding errors. A pair whose upper bound lies below what a query has
already found is done; the others are computed from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.tiles import each_tile, first_of_each, matrix, usable_vectors, widest

STRIP = 1024            # queries and rows whose coarse products are held at a time
PAIRS = 1 << 16         # pairs whose exact products are computed at a time
WIDTH = 1024            # products of so many 8-bit components add up exactly in single precision


class Coarse:
    """Rows of a matrix as 8-bit integers, and how far they are from the original."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.small = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.small * self.scale[:, None]
        self.size = np.linalg.norm(vectors, axis=1)
        self.rounded_size = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(vectors - rounded, axis=1)

    def products(self, mine: slice, other: "Coarse", theirs: slice) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products and the most by which each can be wrong."""
        a, b = self.small[mine], other.small[theirs]
        whole = np.zeros((len(a), len(b)))
        for at in range(0, a.shape[1], WIDTH):
            whole += a[:, at:at + WIDTH].astype(np.float32) @ b[:, at:at + WIDTH].astype(np.float32).T
        whole *= self.scale[mine, None] * other.scale[theirs]
        wrong = np.outer(self.rounded_size[mine], other.error[theirs]) + np.outer(self.error[mine], other.size[theirs])
        wrong += 1e-12 * np.outer(self.size[mine], other.size[theirs])  # rounding of the double-precision sums themselves
        return whole, wrong


def exact_products(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the chosen pairs of rows; equal rows give equal products wherever they stand."""
    out = np.empty(len(left))
    for at in range(0, len(left), PAIRS):
        part = slice(at, at + PAIRS)
        out[part] = (a[left[part]] * b[right[part]]).sum(axis=1)
    return out


def _without_far_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of all rows but those with ``count`` equal vectors of smaller ids before them, which no query can need."""
    order = np.argsort(ids, kind="stable")
    _, copy_of = np.unique(vectors[order], axis=0, return_inverse=True)
    return order[np.sort(first_of_each(copy_of.ravel(), np.zeros(len(ids)), np.arange(len(ids)), count))]


def nearest_vectors(df: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For each query its ``count`` nearest other rows, or all if there are fewer.

    ``queries`` is a condition on the columns of ``df``. Nearness is the inner product in double precision; higher comes
    first, ties go to the smaller id. All rows are compared, so none of the nearest is missed.

    Ids are integers. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id. Repeated rows count once; of different vectors with
    one id, the least counts. Shorter vectors count as ending in zeros. An empty table gives an empty result.
    """
    rows = stored(usable_vectors(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)), "vectors")
    ids = df.where(queries).select(F.col(f"`{id_col}`").alias("id")).distinct()
    asked = stored(rows.join(ids, "id", "left_semi"), "queries")
    key = rows.schema["id"].dataType.simpleString()

    def search(asking: pa.Table, others: pa.Table) -> pa.Table:
        width = widest(asking["vector"], others["vector"])
        query, other = asking["id"].to_numpy(), others["id"].to_numpy()
        rows = matrix(others["vector"], width)
        kept = _without_far_copies(other, rows, count + 1)
        a, b, other = Coarse(matrix(asking["vector"], width)), Coarse(rows[kept]), other[kept]
        heaps: list[list] = [[] for _ in query]  # the best so far, the worst of them first
        for at in range(0, len(query), STRIP):
            mine = slice(at, at + STRIP)
            reached = np.full(len(query[mine]), -np.inf)
            for start in range(0, len(other), STRIP):
                theirs = slice(start, start + STRIP)
                near, wrong = a.products(mine, b, theirs)
                itself = query[mine, None] == other[theirs]
                sure = np.where(itself, -np.inf, near - wrong)
                if sure.shape[1] >= count:
                    reached = np.maximum(reached, np.partition(sure, -count, axis=1)[:, -count])
                q, r = np.nonzero((near + wrong >= reached[:, None]) & ~itself)
                score = exact_products(a.vectors, b.vectors, q + at, r + start)
                best = first_of_each(q, score, other[theirs][r], count)
                for i, s, o in zip(q[best].tolist(), score[best].tolist(), other[theirs][r[best]].tolist()):
                    heap = heaps[at + i]
                    if len(heap) < count:
                        heapq.heappush(heap, (s, -o))
                    elif (s, -o) > heap[0]:
                        heapq.heapreplace(heap, (s, -o))
                full = [i for i in range(len(reached)) if len(heaps[at + i]) == count]
                reached[full] = np.maximum(reached[full], [heaps[at + i][0][0] for i in full])
        found = [(q, -o, s) for q, heap in zip(query.tolist(), heaps) for s, o in heap]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, types)],
                        names=["query_id", "vec_id", "score"])

    types = [pa.int64() if key == "bigint" else pa.int32(), pa.int64() if key == "bigint" else pa.int32(), pa.float64()]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each_tile(asked, rows, search, f"query_id {key}, vec_id {key}, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
