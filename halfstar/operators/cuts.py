"""Cut points that turn predictions into stars with the most exact hits.

A star is given to each different prediction, never a smaller one to a larger
prediction.  The best assignment is a path through the predictions in order.
They are summed up in blocks of close predictions: a block tells the most hits
it can have for each range of stars, which joins the blocks by ten stars each.
Only the few blocks in which the star changes are looked at again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STARS = [s / 2 for s in range(1, 11)]
# Predictions have 9 decimals, so a block has at most a million different ones.
BLOCKS_PER_UNIT = 1000


def _most_hits(hits: np.ndarray) -> np.ndarray:
    """``[low, high]``: the most hits of the block if all its stars are from ``low`` to ``high``."""
    best = np.where(np.triu(np.ones((len(STARS), len(STARS)), bool)), 0.0, -np.inf)
    for row in hits:
        best = np.maximum.accumulate(best + row, axis=1)
    return best


def _lowest_path(hits: np.ndarray, low: int, high: int) -> np.ndarray:
    """The star of each row with the most hits from ``low`` to ``high``; of several ways, the lowest in every row."""
    rows = [np.zeros(high - low + 1)]
    for row in hits[:, low:high + 1]:
        rows.append(np.maximum.accumulate(rows[-1] + row))
    path, star = np.empty(len(hits), np.int64), high - low
    for i in range(len(hits), 0, -1):
        star = int(np.argmax(rows[i] == rows[i][star]))
        path[i - 1] = star + low
    return path


def fit_cuts(rows: DataFrame) -> list[float | None]:
    """For each star, the least ``pred`` of ``rows`` that gets this or a greater one; None if there is none.

    ``rows`` have ``pred``, rounded to 9 decimals, and ``rating``; rows without a ``pred`` don't count. Of several
    assignments with the most hits, the one with the lowest stars stands. Without rows, all cuts are None.
    """
    counts = (rows.where(F.col("pred").isNotNull()).groupBy("pred")
              .agg(*[F.count(F.when(F.col("rating") == s, 1)).alias(f"h{i}") for i, s in enumerate(STARS)])
              .withColumn("block", F.floor(F.col("pred") * BLOCKS_PER_UNIT)))
    columns = [f"h{i}" for i in range(len(STARS))]

    def summed(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pred")
        return pd.DataFrame({"block": block["block"].iloc[:1], "first": block["pred"].iloc[:1],
                             "hits": [_most_hits(block[columns].to_numpy(float)).ravel().tolist()]})

    blocks = sorted(counts.groupBy("block").applyInPandas(summed, "block long, first double, hits array<double>").collect())
    if not blocks:
        return [None] * len(STARS)
    hits = [np.array(b["hits"]).reshape(len(STARS), -1) for b in blocks]
    best = [np.zeros(len(STARS))]  # with all stars so far up to each one
    for h in hits:
        best.append(np.max(best[-1][:, None] + h, axis=0))
    last = [int(np.argmax(best[-1] == best[-1][-1]))]  # the star at the end of each block, from the last block on
    for h, before, after in zip(hits[::-1], best[-2::-1], best[::-1]):
        last.append(int(np.argmax(before + h[:, last[-1]] == after[last[-1]])))
    ranges = list(zip(last[::-1], last[-2::-1]))
    changes = {b["block"]: r for b, r in zip(blocks, ranges) if r[0] < r[1]}

    def cut(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pred")
        path = _lowest_path(block[columns].to_numpy(float), *changes[block["block"].iloc[0]])
        return pd.DataFrame({"star": path, "pred": block["pred"]}).groupby("star", as_index=False).min()

    found = {ranges[0][0]: blocks[0]["first"]}
    if changes:
        given = counts.where(F.col("block").isin(list(changes))).groupBy("block").applyInPandas(cut, "star int, pred double")
        for star, pred in given.groupBy("star").agg(F.min("pred")).collect():
            found[star] = min(pred, found.get(star, pred))
    return [min((p for s, p in found.items() if s >= star), default=None) for star in range(len(STARS))]


def with_star(rows: DataFrame, cuts: list[float | None]) -> DataFrame:
    """``rows`` with ``star``: the greatest one whose cut is at most ``pred``, else the smallest that the cuts give."""
    known = [(s, c) for s, c in zip(STARS, cuts) if c is not None]
    if not known:
        return rows.withColumn("star", F.lit(None).cast("double"))
    smallest = max(s for s, c in known if c == known[0][1])
    star = F.coalesce(*[F.when(F.col("pred") >= c, F.lit(s)) for s, c in known[::-1]], F.lit(smallest))
    return rows.withColumn("star", F.when(F.col("pred").isNotNull(), star))
