"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integers. Components are scaled to integers and reduced modulo several primes. The residues are small
enough for products of whole tiles in single precision to be exact, and the residues of a score give the score itself
by the Chinese remainder theorem.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.tiles import each_tile, first_of_each, matrix, usable_vectors, widest

EXACT = 1 << 24         # single precision holds all integers up to this one
STRIP = 512             # anchors whose scores are held at a time
LARGEST = 1 << 55       # scores and scaled components stay below this, which leaves room for percentages


def primes_for(largest: int, width: int) -> list[int]:
    """Primes whose product exceeds ``2 * largest`` and whose residues can be summed over ``width`` products exactly."""
    top = 2 * math.isqrt(EXACT // width) + 1  # residues lie between -(p - 1) / 2 and (p - 1) / 2
    found, product, n = [], 1, top
    while product <= 2 * largest:
        if n < 3:
            raise ValueError(f"vectors of {width} components are too long for scores up to {largest}")
        if n % 2 and all(n % k for k in range(3, math.isqrt(n) + 1, 2)):
            found.append(n)
            product *= n
        n -= 1
    return found


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, as 64-bit integers."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    largest = int(math.prod(float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max())) for m in (a, b)) * (1 + 1e-9)) + 1
    if largest >= LARGEST:
        raise ValueError("scores are too large for exact 64-bit integers")
    # Mixed radix: score = d0 + d1 p0 + d2 p0 p1 + ..., each digit from the residue and the digits before it.
    score, unit = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(largest, a.shape[1]):
        half = p // 2
        left, right = (((m + half) % p - half).astype(np.float32) for m in (a, b))
        residue = (left @ right.T).astype(np.int64)
        digit = (residue - score % p) % p * pow(unit, -1, p) % p
        digit[digit > half] -= p  # signed digits reach just as far below zero as above
        score += digit * unit
        unit *= p
    return score


def _scaled(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    out = np.floor(matrix(vectors, width) * scale)
    if out.size and np.abs(out).max() >= LARGEST:
        raise ValueError("scaled components are too large for exact 64-bit integers")
    return out.astype(np.int64)


def mine_hard_negatives(df: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: float = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of another label within a window of scores.

    ``anchors`` is a condition on the columns of ``df``. A score is the inner product of two vectors whose components
    are ``floor(scale * x)``; higher scores come first, ties go to the smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. A negative has at least ``least_percent`` and at most
    ``most_percent`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without id or label, and vectors that are null or hold a null or non-finite component,
    take no part. Repeated rows count once; of different rows with one id, the one with the least label and vector
    counts. Shorter vectors count as ending in zeros. A positive without negatives has no rows, and an empty table
    gives an empty result. Scores of 2^55 and more raise an error.
    """
    marked = df.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
    rows = stored(usable_vectors(df, id_col, vector_col, label_col), "vectors")
    ids = marked.where("_anchor").select(F.col(f"`{id_col}`").alias("id")).distinct()
    asked = stored(rows.join(ids, "id", "left_semi"), "anchors")
    key, label = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))

    def scores(queries: pa.Table, others: pa.Table):
        """Strips of anchors: their place, and their scores with all rows of the tile."""
        width = widest(queries["vector"], others["vector"])
        a, b = (_scaled(t["vector"], width, scale) for t in (queries, others))
        for at in range(0, len(a), STRIP):
            yield at, exact_scores(a[at:at + STRIP], b)

    def sides(queries: pa.Table, others: pa.Table) -> list[np.ndarray]:
        return [t[c].to_numpy() for t in (queries, others) for c in ("id", "label")]

    def find_positives(queries: pa.Table, others: pa.Table) -> pa.Table:
        anchor, own, other, theirs = sides(queries, others)
        found = [(anchor[:0], other[:0], np.zeros(0, np.int64))]
        for at, score in scores(queries, others) if len(other) else ():
            mine = slice(at, at + STRIP)
            fits = (own[mine, None] == theirs) & (anchor[mine, None] != other)
            if len(other) > positives:  # no score below the last place is needed; ties with it are
                masked = np.where(fits, score, -LARGEST)
                fits &= score >= np.partition(masked, -positives, axis=1)[:, -positives, None]
            q, r = np.nonzero(fits)
            best = first_of_each(q, score[q, r], other[r], positives)
            found.append((anchor[mine][q[best]], other[r[best]], score[q, r][best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = (each_tile(asked, rows, find_positives, f"anchor_id {key}, positive_id {key}, positive_score long")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    wanted = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    with_positives = stored(asked.join(wanted, "id").select(
        "*", F.col("positives.positive_id").alias("positive_ids"), F.col("positives.positive_score").alias("positive_scores"))
        .drop("positives"), "anchors")

    def find_negatives(queries: pa.Table, others: pa.Table) -> pa.Table:
        anchor, own, other, theirs = sides(queries, others)
        lists = [queries[c].to_pylist() for c in ("positive_ids", "positive_scores")]
        found = [(anchor[:0], anchor[:0], other[:0], np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at, score in scores(queries, others) if len(other) else ():
            mine = slice(at, at + STRIP)
            differs = own[mine, None] != theirs
            for k in range(positives):  # the k-th positive of every anchor that has so many
                having = np.array([i for i, x in enumerate(lists[0][mine]) if k < len(x)], np.int64)
                positive = np.array([lists[0][at + i][k] for i in having], anchor.dtype)
                bound = np.array([lists[1][at + i][k] for i in having], np.int64)
                least, most = -(-bound * least_percent // 100), bound * most_percent // 100
                near = score[having]
                q, r = np.nonzero(differs[having] & (near >= least[:, None]) & (near <= most[:, None]))
                best = first_of_each(q, near[q, r], other[r], negatives)
                q, r = q[best], r[best]
                found.append((anchor[mine][having][q], positive[q], other[r], bound[q], near[q, r]))
        return pa.table([np.concatenate(c) for c in zip(*found)],
                        names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (each_tile(with_positives, rows, find_negatives, f"anchor_id {key}, positive_id {key}, negative_id {key}, "
                      "positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
