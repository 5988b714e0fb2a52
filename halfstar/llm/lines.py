"""Removal of lines that many documents share, such as navigation, licences and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.text import BLANKS, ascii_lower, keyed

# At most this many keys (two hashes each) are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000


def _two_hashes(key: str) -> list[Column]:
    """96 bits, so that lines are not confused even among trillions."""
    return [F.xxhash64(key).alias("h1"), F.hash(key).alias("h2")]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Lines end at a line feed. A line's key is the line without white space at both ends, A-Z lower-cased; keys
    under ``min_chars`` characters are never dropped. The other lines stay in order.

    Returns the columns of ``docs`` with the text replaced, and ``n_lines`` (before dropping) and ``n_dropped``,
    which take the place of columns of those names. A null or empty text is one empty line. Each row counts as one
    document, also where rows repeat. An empty table gives an empty result.
    """
    rows = keyed(docs, id_col, text_col)
    keys = rows.select("id", "text_hash", F.transform(
        F.split("text", "\n"), lambda line: ascii_lower(F.btrim(line, F.lit(BLANKS)))).alias("keys"))
    common = stored(keys.select(F.explode(F.array_distinct("keys")).alias("key"))
                    .where(F.char_length("key") >= min_chars)
                    .groupBy(*_two_hashes("key")).agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).drop("n"), "common-lines")
    if common.count() <= BROADCAST_ROWS:  # then no task gathers the copies of a very common line
        common = F.broadcast(common)
    # Only hashes and line numbers are shuffled here; the texts move once, in the join below.
    drops = (keys.select("id", "text_hash", F.posexplode("keys").alias("line", "key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "text_hash", "line", *_two_hashes("key"))
             .join(common, ["h1", "h2"], "left_semi")
             .groupBy("id", "text_hash").agg(F.collect_set("line").alias("drops")))
    joined = rows.join(drops.select(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), "drops"),
                       F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops")  # hashed, so linear in the lines
    kept = F.transform(places, lambda i: F.get("lines", i))
    out = (joined.withColumn("lines", F.split("text", "\n"))
           .select("doc", F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
                   F.size("lines").cast("long").alias("n_lines"),
                   F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped")))
    counts = ("n_lines", "n_dropped")
    return out.select(*[F.col("kept").alias(c) if c == text_col else F.col(f"doc.`{c}`")
                        for c in docs.columns if c not in counts], *counts)
