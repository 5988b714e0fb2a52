"""Short fingerprints of documents whose agreement estimates how alike two texts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.text import BLANKS, shingle_hashes

BINS = 256          # one minimum is kept for each of this many ranges of hash values
LOW_BITS = 8        # of each minimum, this many bits are stored
PROBES = 8          # random bins tried one by one before all filled bins are ranked


def add_fingerprint(df: DataFrame, text_col: str, out_col: str, shingle: int = 5) -> DataFrame:
    """Add ``out_col``, an array of ``BINS`` small numbers: a one-permutation MinHash of the text's word shingles.

    The shingles are hashed once. The top bits of a hash name its bin and each bin keeps its least hash. An empty
    bin borrows from a bin that hashing draws for it, again and again until a filled one is drawn, so two texts draw
    alike. Of each value the low bits are stored. Texts with equal words have equal fingerprints; a null text counts
    as empty, and a text under ``shingle`` words has one shingle.
    """
    keep = [c for c in df.columns if c != out_col]
    rest = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("rest")
    words = F.array_remove(F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), f"[{BLANKS}]+"), "")
    step = df.select(rest, words.alias("words"))
    step = step.select("rest", F.sort_array(shingle_hashes("words", shingle)).alias("hashes"))

    def bin_of(h: Column) -> Column:  # rises with the signed hash, from 0
        return (F.shiftright(h, 64 - BINS.bit_length() + 1) + BINS // 2).cast("int")

    hashes = F.col("hashes")
    step = step.select("rest", F.filter(hashes, lambda h, i: (i == 0) | (bin_of(F.get(hashes, i - 1)) != bin_of(h)))
                       .alias("least"))
    least = F.col("least")

    def upto(h: Column, i: Column) -> Column:
        """Nulls for the empty bins since the last filled one, then ``h``."""
        before = F.when(i == 0, F.lit(-1)).otherwise(bin_of(F.get(least, i - 1)))
        return F.concat(F.array_repeat(F.lit(None).cast("long"), bin_of(h) - before - 1), F.array(h))

    tail = F.array_repeat(F.lit(None).cast("long"), BINS - 1 - bin_of(F.element_at(least, -1)))
    step = step.select("rest", "least", F.concat(F.flatten(F.transform(least, upto)), tail).alias("bins"))

    def filled(h: Column, i: Column) -> Column:
        drawn = [F.get(F.col("bins"), F.xxhash64(i, F.lit(k)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(PROBES)]
        ranked = F.array_min(F.transform(least, lambda x: F.struct(F.xxhash64(i, bin_of(x)), x.alias("h"))))["h"]
        return F.coalesce(h, *drawn, ranked).bitwiseAND(F.lit(2 ** LOW_BITS - 1)).cast("short")

    # Unpacked in a step of its own: in this one, a column of the input named "bins" would hide the bins.
    step = step.select("rest", F.transform("bins", filled).alias("packed"))
    return step.select(*[F.col(f"rest.`{c}`") for c in keep], F.col("packed").alias(out_col))


def packed(fingerprint: str) -> Column:
    """The fingerprint as hexadecimal text, ``LOW_BITS`` bits a bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), LOW_BITS // 4, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity, 0 to 1: the share of equal bins, less what equal low bits give by chance."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    chance = 2.0 ** -LOW_BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
