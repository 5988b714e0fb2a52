"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid scores of the rating scale: half stars from 0.5 to 5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_scale(rating: str | Column) -> Column:
    """True when the score is one of the valid half-star values (NULL is not)."""
    return F.coalesce(col_(rating).isin(*RATING_SCALE), F.lit(False))


def snap(pred: str | Column, step: float = 0.5, lo: float = 0.5, hi: float = 5.0) -> Column:
    """Round to the nearest multiple of ``step`` (exact halves to even), then
    clamp to ``[lo, hi]``.  NULL stays NULL; ``least``/``greatest`` would not
    keep it, so the clamp is a CASE."""
    s = F.bround(col_(pred) / F.lit(step), 0) * F.lit(step)
    return (F.when(s.isNull(), F.lit(None).cast("double"))
            .when(s <= F.lit(lo), F.lit(float(lo)))
            .when(s >= F.lit(hi), F.lit(float(hi)))
            .otherwise(s))


def centered_bin(x: str | Column, width: float) -> Column:
    """Bin ``k`` holds ``(k - 0.5)w < x <= (k + 0.5)w``."""
    return F.ceil(col_(x) / F.lit(width) - F.lit(0.5)).cast("bigint")


def release_year(title: str | Column) -> Column:
    """Year of a ``(YYYY)`` that ends the title after trailing blanks; NULL otherwise."""
    y = F.regexp_extract(F.rtrim(col_(title)), r"\((\d{4})\)\z", 1)
    return F.when(y == "", F.lit(None)).otherwise(y).cast("int")


def genre_list(genres: str | Column) -> Column:
    """Distinct genre names of a pipe-separated list, compared as written.
    A NULL or empty list gives ``[NULL]`` so that an explode keeps the row
    under a NULL genre."""
    g = col_(genres)
    return F.when(g.isNull() | (g == ""), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.split(g, r"\|"))
    )


def draw_hash(salt: str, seed: int, *keys: str) -> Column:
    """Repeatable pseudo-random draw key: the MD5 of ``salt:seed:key1:key2``.
    It depends only on the row's values, never on partitioning."""
    parts: list[Column] = [F.lit(salt), F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
