"""Column expressions on text that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc`` (the whole row), ``id``, ``text`` (null as empty) and ``text_hash``.

    ``id`` and ``text_hash`` together find a row again after a shuffle. Rows that agree in both are copies
    and get equal decisions, so repeated and null ids do no harm.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.withColumn("text_hash", F.xxhash64("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shingle_hashes(words: str, size: int = 5) -> Column:
    """Hashes of the runs of ``size`` words in array column ``words``, in order.

    A shorter text has one run, all its words; a text without words has one run, the empty one.
    """
    w = F.col(words)
    runs = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                       lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    return F.when(F.size(w) >= size, runs).otherwise(F.array(F.xxhash64(F.concat_ws(" ", w))))
