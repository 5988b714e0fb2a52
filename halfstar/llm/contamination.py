"""Search for benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.text import keyed, shingle_hashes

# At most this many sketch rows (some 30 bytes each) are sent to every executor; larger tables are shuffled.
BROADCAST_ROWS = 500_000


# Scripts that are written without blanks between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"


def _words(text: str) -> Column:
    """Lower-case runs of letters, marks and digits; in scripts without blanks, each character."""
    lower = F.lower(text)
    spaced = F.when(F.octet_length(lower) == F.char_length(lower), lower).otherwise(F.regexp_replace(lower, UNSPACED, " $1 "))
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: str, size: int) -> Column:
    w = F.col(words)
    runs = F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.array_join(F.slice(w, i, size), " "))
    return F.array_distinct(F.when(F.size(w) >= size, runs).otherwise(F.array(F.array_join(w, " "))))


def _find_short_items(rows: DataFrame, tests: DataFrame) -> DataFrame | None:
    """Pairs of a document and an item whose words stand in the document in a row; None if there are no items."""
    lengths = tests.groupBy(F.size("words").alias("n")).count().collect()  # fewer rows than a shingle has words
    if not lengths:
        return None
    wanted = tests.select("item", F.array_join("words", " ").alias("run"))
    if sum(r["count"] for r in lengths) <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    runs = (rows.select("id", _words("text").alias("words"))
            .select("id", F.explode(F.array_distinct(F.concat(*[_shingles("words", r.n) for r in lengths]))).alias("run")))
    return runs.join(wanted, "run").select(F.col("id").alias("doc_id"), F.col("item").alias("item_id")).distinct()


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5, min_words: int = 1, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of which the document holds at least ``threshold`` of the word shingles.

    An item's sketch is its least shingle hashes, one more than a matching document may lack, so every match shares
    a hash with the sketch. Items are partitioned by size. The larger a partition's items, the smaller the hashes
    in their sketches, and a document looks up only hashes that the sketches of items small enough for it can hold.
    What is found is verified on the shingles themselves.

    Returns ``doc_id``, ``item_id`` and ``containment``, one row for each pair. Case and punctuation don't count. An
    item of fewer than ``shingle`` words is found wherever a document has all its words in a row, so a single common
    word matches many documents; items of fewer than ``min_words`` words are not searched for. Null and empty texts match nothing, repeated rows count once, and an empty table on
    either side gives an empty result.
    """
    rows = keyed(docs, id_col, text_col).select("id", "text_hash", "text")
    tests = (items.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
             .withColumn("words", _words("text")).where(F.size("words") >= max(1, min_words)))
    short = _find_short_items(rows, tests.where(F.size("words") < shingle))
    tests = (tests.where(F.size("words") >= shingle)
             .withColumn("hashes", F.sort_array(F.array_distinct(shingle_hashes("words", shingle)))))
    size = F.size("hashes")
    lacking = F.floor(size * (1 - threshold) + 1e-9).cast("int")
    sketches = stored(tests.select("item", size.alias("size"), F.floor(F.log2(size)).cast("int").alias("part"),
                                   F.explode(F.slice("hashes", 1, lacking + 1)).alias("h")), "item-sketches")
    # One row for each power of two among the sizes, so at most 31.
    parts = sketches.groupBy("part").agg(F.max("h").alias("top"), F.min("size").alias("least")).collect()
    top = F.greatest(F.lit(-2 ** 63), F.lit(-2 ** 63), *[
        F.when(F.col("n") >= threshold * p.least - 1e-9, F.lit(p.top)).otherwise(F.lit(-2 ** 63)) for p in parts])
    hashed = (rows.select("id", "text_hash", _words("text").alias("words")).where(F.size("words") > 0)
              .select("id", "text_hash", shingle_hashes("words", shingle).alias("hashes"))
              .withColumn("n", F.size("hashes")).withColumn("top", top))
    looked_up = hashed.select("id", "text_hash", F.explode(F.filter("hashes", lambda h: h <= F.col("top"))).alias("h"))
    small = sketches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    found = (looked_up.join(F.broadcast(sketches) if small else sketches, "h")
             .groupBy("id", "text_hash").agg(F.collect_set("item").alias("items")))

    pairs = (rows.join(found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "items"),
                       F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")))
             .select("id", "items", _words("text").alias("words"))
             .select("id", F.explode("items").alias("item"), _shingles("words", shingle).alias("shingles")))
    exact = tests.select("item", _shingles("words", shingle).alias("wanted"))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    long = (pairs.join(exact, "item").select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), share.alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
    return long if short is None else long.unionByName(short.withColumn("containment", F.lit(1.0)))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which ``find_items`` finds no item; ``options`` as there."""
    found = find_items(docs, items, **options).select("doc_id").distinct()
    id_col = options.get("id_col", "doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    clean = rows.join(found, F.col(f"row.`{id_col}`").eqNullSafe(F.col("doc_id")), "left_anti")
    return clean.select("row.*")
