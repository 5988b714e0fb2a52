"""Parsing of raw ``::``-delimited exports into typed tables.

Every line is either accepted into the typed table or set aside with the
reason it was rejected, never both.  Lines are parsed as text with built-in
string functions: a CSV reader would merge fields at quotes and drop text
after a third delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions import RATING_SCALE

# \z is the very end; $ would also match before a final line break.
INT_PATTERN = r"^-?[0-9]+\z"
SCORE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
EPOCH_PATTERN = r"^[0-9]+\z"
MAX_EPOCH_SECONDS = 9999999999


def _strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``user::item::rating::ts`` lines.

    Returns every input line with ``user_id, item_id, rating, ts`` and
    ``reason``; ``reason`` is NULL exactly for accepted lines.  A line is
    accepted when, after one trailing carriage return and the blanks at both
    ends are removed, it has exactly four fields: integer user and item that
    fit 64 bits, a score written as digits with an optional fraction that is
    one of the ten half-star values, and epoch seconds from 0 to 9999999999.
    """
    s = F.trim(_strip_cr(F.col(line_col)))
    parts = F.split(s, "::", -1)
    u_txt, i_txt, r_txt, t_txt = (F.get(parts, k) for k in range(4))
    user = F.when(u_txt.rlike(INT_PATTERN), u_txt.try_cast("bigint"))
    item = F.when(i_txt.rlike(INT_PATTERN), i_txt.try_cast("bigint"))
    rating = F.when(r_txt.rlike(SCORE_PATTERN), r_txt.try_cast("double"))
    ts_wide = F.when(t_txt.rlike(EPOCH_PATTERN), t_txt.try_cast("decimal(38,0)"))
    reason = (
        F.when(s == "", F.lit("empty line"))
        .when(F.size(parts) != 4, F.lit("not four fields"))
        .when(user.isNull(), F.lit("bad user_id"))
        .when(item.isNull(), F.lit("bad item_id"))
        .when(rating.isNull(), F.lit("bad rating"))
        .when(~rating.isin(*RATING_SCALE), F.lit("rating off scale"))
        .when(ts_wide.isNull(), F.lit("bad ts"))
        .when(ts_wide > F.lit(MAX_EPOCH_SECONDS), F.lit("ts out of range"))
    )
    return lines.select(
        "*",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        ts_wide.cast("bigint").alias("ts"),
        reason.alias("reason"),
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "ts")


def parse_film_lines(lines: DataFrame, line_col: str = "line", order_col: str = "pos") -> DataFrame:
    """Parse ``item::title::genres`` lines into candidate catalog rows.

    A line is cut at its first two ``::``; further ``::`` stay in genres and
    quotes are plain text.  It is a candidate when it has at least two ``::``
    and its id, trimmed, is a 64-bit integer.  Returns every line with
    ``item_id, title, genres, reason`` and the order column.
    """
    s = _strip_cr(F.col(line_col))
    parts = F.split(s, "::", 3)
    id_txt = F.trim(F.get(parts, 0))
    item = F.when(id_txt.rlike(INT_PATTERN), id_txt.try_cast("bigint"))
    reason = (
        F.when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(item.isNull(), F.lit("bad item_id"))
    )
    return lines.select(
        F.col(line_col).alias("line"),
        F.col(order_col).alias("pos"),
        item.alias("item_id"),
        F.get(parts, 1).alias("title"),
        F.get(parts, 2).alias("genres"),
        reason.alias("reason"),
    )


def resolve_film_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One catalog row per id: the first accepted line in file order wins.

    Exact repeats of the winning text count once; a line that gives the same
    id another title or genres is set aside as a conflict.  Returns
    ``(films, quarantine)``.
    """
    ok = parsed.where(F.col("reason").isNull())
    winners = ok.groupBy("item_id").agg(
        F.min_by(F.struct("title", "genres"), F.col("pos")).alias("w")
    ).select("item_id", F.col("w.title").alias("w_title"), F.col("w.genres").alias("w_genres"))
    films = winners.select("item_id", F.col("w_title").alias("title"), F.col("w_genres").alias("genres"))
    conflicts = (
        ok.join(winners, "item_id")
        .where(~(F.col("title").eqNullSafe(F.col("w_title")) & F.col("genres").eqNullSafe(F.col("w_genres"))))
        .select("line", F.lit("conflicting text for item_id").alias("reason"))
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return films, rejected.unionByName(conflicts)
