"""Exact quantiles without gathering a column in one place.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one task, which does not hold for a timestamp column of a large log.  Here an
order statistic (the value of rank ``k``) is found in a few scans shared by
all columns and all wanted ranks:

1. One aggregate gives count, min, max, mean and Greenwald-Khanna estimates
   of the values just below and just above each wanted rank.
2. One aggregate counts, per estimated bracket ``[lo, hi]``, the values below
   ``lo`` and up to ``hi``; a bracket that does not contain rank ``k`` is
   widened to the whole range, so correctness never rests on the estimate.
3. Brackets holding at most ``SMALL_INTERVAL_ROWS`` values are read and the
   value picked; larger ones are narrowed by rounds of equal-width bucket
   counts (partial aggregates of at most ``BUCKETS`` rows per bracket).

Quartiles interpolate between order statistics at position ``1 + (n-1)p``,
as R's default ``quantile`` and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
SMALL_INTERVAL_ROWS = 20000
MAX_ROUNDS = 12
GK_ACCURACY = 10000


def _positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = 1 + (n - 1) * p
        lo = int(math.floor(pos))
        out.append((lo, int(math.ceil(pos)), pos - lo))
    return out


def _narrow(data: DataFrame, pending: dict, found: dict) -> None:
    """Resolve ``pending[(c, k)] = (lo, hi, below)`` by bucket rounds over ``data(c, x)``."""
    for _ in range(MAX_ROUNDS):
        for key, (lo, hi, _b) in list(pending.items()):
            if lo == hi:
                found[key] = lo
                del pending[key]
        if not pending:
            return
        intervals = sorted({(c, lo, hi) for (c, _k), (lo, hi, _b) in pending.items()})
        tags = []
        for idx, (c, lo, hi) in enumerate(intervals):
            b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(hi - lo) * F.lit(BUCKETS)), F.lit(BUCKETS - 1))
            inside = (F.col("c") == c) & (F.col("x") >= lo) & (F.col("x") <= hi)
            tags.append(F.when(inside, F.struct(F.lit(idx).alias("iv"), b.alias("b"))))
        tagged = data.select("x", F.explode(F.array(*tags)).alias("t")).where(F.col("t").isNotNull())
        counts = (tagged.groupBy(F.col("t.iv").alias("iv"), F.col("t.b").alias("b"))
                  .agg(F.count("*").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx")).collect())
        by_iv: dict[int, list] = {}
        for r in counts:
            by_iv.setdefault(r["iv"], []).append(r)
        small = []
        for key, (lo, hi, below) in list(pending.items()):
            rows = sorted(by_iv.get(intervals.index((key[0], lo, hi)), []), key=lambda r: r["b"])
            cum = below
            for r in rows:
                if cum + r["n"] >= key[1]:
                    if r["mn"] == r["mx"]:
                        found[key] = r["mn"]
                    elif r["n"] <= SMALL_INTERVAL_ROWS:
                        small.append((key, r["mn"], r["mx"], cum))
                    else:
                        pending[key] = (r["mn"], r["mx"], cum)
                        break
                    del pending[key]
                    break
                cum += r["n"]
        _read_small(data, small, found)
    if pending:
        raise RuntimeError("order statistics did not converge")


def _read_small(data: DataFrame, small: list, found: dict) -> None:
    """Pick ranks from brackets small enough to read, all in one scan."""
    if not small:
        return
    # A value may lie in several brackets; tag each row with every bracket it falls in.
    tags = F.array(*[F.when((F.col("c") == c) & (F.col("x") >= lo) & (F.col("x") <= hi), F.lit(i))
                     for i, ((c, _k), lo, hi, _b) in enumerate(small)])
    rows = data.select("x", F.explode(tags).alias("i")).where(F.col("i").isNotNull()).collect()
    by: dict[int, list] = {}
    for r in rows:
        by.setdefault(r["i"], []).append(r["x"])
    for i, (key, _lo, _hi, below) in enumerate(small):
        vals = sorted(by.get(i, []))
        found[key] = vals[key[1] - below - 1]


def exact_quantiles_many(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict]:
    """Per column: ``n, min, max, mean`` and interpolated ``quantiles`` of non-NULL values."""
    eps = 3.0 / GK_ACCURACY
    seeds = sorted({q for p in probs for q in (p - eps, p + eps) if 0.0 < q < 1.0})
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"),
                 F.avg(x).alias(f"av{i}")]
        if seeds:
            aggs.append(F.percentile_approx(x, seeds, GK_ACCURACY).alias(f"ap{i}"))
    s = df.agg(*aggs).first()
    out: dict[str, dict] = {}
    brackets: dict = {}
    for i, c in enumerate(cols):
        n = s[f"n{i}"]
        out[c] = {"n": n, "min": s[f"mn{i}"], "max": s[f"mx{i}"], "mean": s[f"av{i}"]}
        if not n:
            continue
        approx = dict(zip(seeds, s[f"ap{i}"])) if seeds else {}
        for p, (lo_r, hi_r, _f) in zip(probs, _positions(n, probs)):
            lo = approx.get(p - eps, s[f"mn{i}"])
            hi = approx.get(p + eps, s[f"mx{i}"])
            for k in (lo_r, hi_r):
                brackets[(i, k)] = (float(min(lo, hi)), float(max(lo, hi)))
    data = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x"))
                                         for i, c in enumerate(cols)])).alias("v")).select("v.c", "v.x") \
        .where(F.col("x").isNotNull())
    found: dict = {}
    pending: dict = {}
    if brackets:
        keys = sorted(brackets)
        checks = []
        for j, (i, k) in enumerate(keys):
            lo, hi = brackets[(i, k)]
            xc = F.col(cols[i]).cast("double")
            checks += [F.count_if(xc < lo).alias(f"b{j}"), F.count_if(xc <= hi).alias(f"u{j}")]
        counts = df.agg(*checks).first()
        small = []
        for j, (i, k) in enumerate(keys):
            lo, hi = brackets[(i, k)]
            below, upto = counts[f"b{j}"], counts[f"u{j}"]
            if not (below < k <= upto):
                lo, hi, below = float(s[f"mn{i}"]), float(s[f"mx{i}"]), 0
                upto = s[f"n{i}"]
            if lo == hi:
                found[(i, k)] = lo
            elif upto - below <= SMALL_INTERVAL_ROWS:
                small.append(((i, k), lo, hi, below))
            else:
                pending[(i, k)] = (lo, hi, below)
        _read_small(data, small, found)
        _narrow(data, pending, found)
    for i, c in enumerate(cols):
        n = out[c]["n"]
        if not n:
            out[c]["quantiles"] = [None for _ in probs]
            continue
        out[c]["quantiles"] = [found[(i, lo)] + f * (found[(i, hi)] - found[(i, lo)])
                               for lo, hi, f in _positions(n, probs)]
    return out


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> dict:
    """Interpolated quantiles of non-NULL ``col``, with ``n``, ``min``, ``max`` and ``mean``."""
    return exact_quantiles_many(values, [col], probs)[col]
