"""Removal of passages that also start in an earlier document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.text import keyed

GRAM = 8            # words whose least hash in a window is the window's minimiser
BUCKET = 5_000      # buckets with more strings than this are counted by window instead
ODD = 0x9E3779B97F4A7C15
AT_ONCE = 500       # documents handled at a time


def _word_ends(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word when one blank joins them."""
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return np.concatenate([[0], ends[:-1] + 1]), ends


def _minimisers(words: list[bytes], window: int) -> np.ndarray:
    """For each window of words, the least hash among its runs of ``GRAM`` words."""
    size = min(GRAM, window)
    grams = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    word, width, power = grams, 1, ODD
    while width * 2 <= size:
        grams = grams[:-width] * np.uint64(power) + grams[width:]
        width, power = width * 2, power * power % 2 ** 64
    for k in range(width, size):  # where ``size`` is no power of two
        grams = grams[:-1] * np.uint64(ODD) + word[k:]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(ODD)
    grams ^= grams >> np.uint64(29)
    span, width = window - size + 1, 1
    while width * 2 <= span:
        grams = np.minimum(grams[:-width], grams[width:])
        width *= 2
    return np.minimum(grams[:len(grams) - (span - width)], grams[span - width:]).view(np.int64)


def _strings(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Where each document's runs of windows with one minimiser lie, with a hash of their words."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part, row, found = batch.slice(at, AT_ONCE), [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                words = text.encode().split()
                if len(words) < window:
                    continue
                least = _minimisers(words, window)
                first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                count = np.diff(np.append(first, len(least)))
                joined, (starts, ends) = b" ".join(words), _word_ends(words)
                digest = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in
                          zip(starts[first].tolist(), ends[first + count + window - 2].tolist())]
                row.append(np.full(len(first), i))
                found.append((least[first], np.array(digest, np.uint64).view(np.int64), first, count))
            if row:
                where = pa.array(np.concatenate(row))
                key, digest, first, count = (pa.array(np.concatenate(c)) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([part.column("id").take(where), part.column("text_hash").take(where), key, digest,
                                                  first.cast(pa.int32()), count.cast(pa.int32())],
                                                 ["id", "text_hash", "key", "digest", "first", "count"])


def _cut_out(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the listed strings, joined by blanks."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part, rows = batch.slice(at, AT_ONCE), []
            for text, strings in zip(part.column("text").to_pylist(), part.column("strings").to_pylist()):
                words = text.encode().split()
                rows += [s | {"words": b" ".join(words[s["first"]:s["first"] + s["count"] + window - 1])} for s in strings]
            yield from pa.Table.from_pylist(rows, pa.schema([
                ("key", pa.int64()), ("digest", pa.int64()), ("least", pa.int64()), ("many", pa.bool_()), ("words", pa.binary())])).to_batches(5_000)


def _windows(words: bytes, window: int) -> list[bytes]:
    starts, ends = _word_ends(words.split(b" "))
    return [words[a:b] for a, b in zip(starts.tolist(), ends[window - 1:].tolist())]


def _count_bucket(rows: list[tuple[int, int, int, bytes]], window: int) -> list[tuple[int, int, list[int]]]:
    """Sort all windows of a bucket; each string gets, for each window, the least document that the window starts in."""
    entries = sorted((w, least, k, i) for k, (_, _, least, words) in enumerate(rows) for i, w in enumerate(_windows(words, window)))
    firsts: list[dict[int, int]] = [{} for _ in rows]
    for _, same in groupby(entries, key=lambda e: e[0]):
        least = None
        for _, own, k, i in same:
            least = own if least is None else least
            firsts[k][i] = least
    return [(key, digest, [firsts[k][i] for i in range(len(firsts[k]))]) for k, (key, digest, _, _) in enumerate(rows)]


def _sort_buckets(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("firsts", pa.list_(pa.int64()))])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "least", "words")))

    done: list[tuple] = []
    for _, bucket in groupby(rows(), key=lambda r: r[0]):
        done += _count_bucket(list(bucket), window)
        if len(done) > 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def _remove(text: str, repeats: list[dict], own: int, window: int) -> tuple[str, int, int]:
    """The text without the words that windows first seen in documents before ``own`` cover, and both counts."""
    raw = text.encode()
    words = raw.split()
    if not repeats:
        return text, len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    for r in repeats:
        firsts = np.array(r["firsts"] or [r["least"]] * r["count"], np.int64)
        at = r["first"] + np.flatnonzero(firsts < own)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~gone, [False]]).astype(np.int8)))
    position, pieces = 0, []
    for i, word in enumerate(words):  # places of the words in the text as it stands
        position = raw.index(word, position)
        pieces.append((position, position + len(word)))
        position += len(word)
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(raw[pieces[a][0]:pieces[b - 1][1]])
    return b" ".join(kept).decode(), len(words), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts in a document with a smaller id.

    Words are runs between ASCII white space, compared as they are. Consecutive windows with one minimiser travel as
    one packed string to the minimiser's bucket, where all windows are sorted and so matched exactly. Only strings
    whose minimiser occurs in several documents travel, equal strings once. Where a bucket has more than ``BUCKET``
    strings, as around a passage that very many documents share, its windows are matched by 128-bit hashes over all tasks.

    Returns the columns of ``docs`` with the text replaced, and ``n_words`` (before removal) and ``n_removed``, which
    take the place of columns of those names. What stays keeps its white space; one blank stands for each removed
    passage inside a text. ``id_col`` holds integers; null ids come before all others, and rows with equal ids don't
    affect each other. A null text has no words and becomes empty. An empty table gives an empty result.
    """
    rows = keyed(docs, id_col, text_col)
    texts = rows.select("id", "text_hash", "text")
    id_type = texts.schema["id"].dataType.simpleString()
    rank = F.coalesce(F.col("id").cast("long"), F.lit(-2 ** 63))
    found = stored(texts.mapInArrow(lambda b: _strings(b, window),
                                    f"id {id_type}, text_hash long, key long, digest long, first int, count int"), "strings")
    shared = (found.groupBy("key").agg(F.min(rank).alias("low"), F.max(rank).alias("high"), F.count("*").alias("n"),
                                       (F.min("digest") != F.max("digest")).alias("differ"))
              .where("low < high").select("key", "differ", (F.col("n") > BUCKET).alias("many")))
    hits = stored(found.join(shared, "key"), "shared-strings")

    # One row for each different string: the least document that has it, and where.
    strings = (hits.groupBy("key", "digest").agg(F.min(F.struct(rank.alias("least"), "id", "text_hash", "first", "count")).alias("at"),
                                                 F.first("differ").alias("differ"), F.first("many").alias("many")))
    listed = (strings.where("differ").groupBy(F.col("at.id").alias("string_id"), F.col("at.text_hash").alias("string_hash"))
              .agg(F.collect_list(F.struct("key", "digest", "at.least", "many", "at.first", "at.count")).alias("strings")))
    same = F.col("id").eqNullSafe(F.col("string_id")) & (F.col("text_hash") == F.col("string_hash"))
    packed = stored(texts.join(listed, same).select("text", "strings").mapInArrow(
        lambda b: _cut_out(b, window), "key long, digest long, least long, many boolean, words binary"), "packed-strings")
    sorted_rows = packed.where("not many").drop("many").repartition("key").sortWithinPartitions("key")
    counted = sorted_rows.mapInArrow(lambda b: _sort_buckets(b, window), "key long, digest long, firsts array<bigint>")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = [xxhash.xxh3_128_digest(w) for w in _windows(row["words"], window)]
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * n, pa.int64()) for c in ("key", "digest", "least")] + [pa.array(range(n), pa.int32()), pa.array(hashes, pa.binary())],
                    ["key", "digest", "least", "place", "hash"])

    by_window = packed.where("many").mapInArrow(hashed, "key long, digest long, least long, place int, hash binary")
    first = by_window.groupBy("hash").agg(F.min("least").alias("first"))
    spread = (by_window.join(first, "hash").groupBy("key", "digest")
              .agg(F.sort_array(F.collect_set(F.struct("place", "first"))).getField("first").alias("firsts")))

    seen = strings.select("key", "digest", "at.least").join(counted.unionByName(spread), ["key", "digest"], "left")
    repeats = (hits.select("id", "text_hash", "key", "digest", "first", "count").join(seen, ["key", "digest"])
               .where(F.when(F.col("firsts").isNull(), F.col("least") < rank).otherwise(F.array_min("firsts") < rank))
               .groupBy(F.col("id").alias("string_id"), F.col("text_hash").alias("string_hash"))
               .agg(F.collect_set(F.struct("first", "count", "least", "firsts")).alias("repeats")))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                out = [_remove(t, r, own, window) for t, r, own in
                       zip(*(part.column(c).to_pylist() for c in ("text", "repeats", "rank")))]
                text, words, removed = zip(*out)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(text, pa.string()), pa.array(words, pa.int64()),
                                                  pa.array(removed, pa.int64())], ["doc", "kept", "n_words", "n_removed"])

    counts = ("n_words", "n_removed")
    rest = [c for c in docs.columns if c not in counts and c != text_col]
    rows = rows.select(F.struct(F.lit(0).alias("_"), *[F.col(f"doc.`{c}`") for c in rest]).alias("doc"), "id", "text_hash", "text")
    joined = rows.join(repeats, same, "left").select("doc", "text", "repeats", rank.alias("rank"))
    out = joined.mapInArrow(remove, f"doc {joined.schema['doc'].dataType.simpleString()}, kept string, n_words long, n_removed long")
    return out.select(*[F.col("kept").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c not in counts], *counts)
