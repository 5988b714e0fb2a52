"""Groups of documents whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import components
from halfstar.llm.tables import stored
from halfstar.llm.text import keyed

SEED = 42
BLOCK = 20_000      # fingerprints of one bucket that are compared in one task
FEW = 8             # buckets of so many are compared all at once


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the text's word shingles.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count again. A text of fewer than
    ``shingle`` words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def _segments(max_bits: int) -> list[int]:
    """Masks of ``max_bits + 1`` neighbouring segments that cover the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _thirds(mask: int) -> list[int]:
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [sum(bits[k::3]) for k in range(3)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _near(a: np.ndarray, b: np.ndarray | np.int64, rings: list[np.ndarray], table: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Which fingerprints keep within the budget of every chain from the table's first segment, and then in all bits."""
    differ = a ^ b
    ok = np.ones(len(differ), bool)
    for length, masks in enumerate(rings, 2):
        ok &= np.bitwise_count((differ & masks[table]).view(np.uint64)) < length
    return ok & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` at most ``max_bits`` bits apart, directly or over others.

    The bits form a ring of ``max_bits + 1`` segments. Two fingerprints so near have a segment from which on the
    first segment is equal, the first two differ in at most one bit, the first three in at most two, and so on.
    So they share a bucket that is named by the first segment and two thirds of the second. In a bucket, pairs
    outside the other budgets go before all bits are compared. Buckets of more than ``BLOCK`` fingerprints are cut
    into blocks, and every two blocks are compared in a task of their own. From a large bucket come only as many links
    as it has fingerprints.
    """
    segments = _segments(max_bits)
    count = len(segments)
    keys = [(segments[i] | segments[(i + 1) % count] & ~third) if count > 1 else segments[i]
            for i in range(count) for third in _thirds(segments[(i + 1) % count])]
    rings = [np.array([_signed(sum(segments[(k // 3 + j) % count] for j in range(length))) for k in range(len(keys))], np.int64)
             for length in range(2, count)]

    buckets = F.explode(F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                                  for k, mask in enumerate(keys)])).alias("bucket")
    rows = stored(prints.select("fingerprint").distinct().select("fingerprint", buckets).select("bucket.*", "fingerprint"), "buckets")
    large = (rows.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
             .select("table", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    dealt = (rows.join(large, ["table", "key"], "left")
             .select("table", "key", "fingerprint", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part")))
    order = ["table", "key", "part"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            found = [(prints[:0], prints[:0])]
            firsts, sizes = np.unique(bucket, return_index=True, return_counts=True)[1:]
            small = np.repeat(sizes <= FEW, sizes)
            for lag in range(1, FEW):
                i = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & small[lag:])
                if len(i):
                    i = i[_near(prints[i], prints[i + lag], rings, table[i], max_bits)]
                    found.append((prints[i], prints[i + lag]))
            for first, size in zip(firsts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
                left = prints[first:first + size]
                while len(left):  # walk through one component after the other; what was reached is not compared again
                    front, left = [left[0]], left[1:]
                    while front and len(left):
                        at = front.pop()
                        near = _near(left, at, rings, int(table[first]), max_bits)
                        if near.any():
                            found.append((np.full(near.sum(), at), left[near]))
                            front.extend(left[near])
                            left = left[~near]
            a, b = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = None
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*order, "fingerprint")]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            table, key, part, prints = columns
            new = np.concatenate([[True], (table[1:] != table[:-1]) | (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
            bucket = np.cumsum(new)
            last = int(np.flatnonzero(new)[-1])  # this bucket may go on in the next batch
            held = [c[last:] for c in columns]
            yield linked(table[:last], bucket[:last], prints[:last])
        if held is not None:
            yield linked(held[0], np.zeros(len(held[0]), int), held[3])

    sorted_rows = dealt.repartition(*order).sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with its fingerprint and its group, whose fingerprints are linked over steps of ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id of the group), and
    ``text_hash`` with ``first``, which is true on the one row that stands for its group: the smallest id and, among
    rows that repeat it, the smallest text hash.

    A null text counts as empty. Texts without words form one group. A row without an id stands for a group only if
    all its rows lack one. An empty table gives an empty result.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                prints = [_signed(fingerprint(t, shingle)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), pa.array(prints, pa.int64())],
                                                 ["id", "text_hash", "fingerprint"])

    rows = keyed(docs, id_col, text_col).select("id", "text_hash", "text")
    signed = stored(rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long"), "simhash")
    least = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("least")
    prints = signed.groupBy("fingerprint").agg(least)
    roots = components(fingerprint_links(prints, max_bits))
    grouped = stored(prints.join(roots, prints["fingerprint"] == roots["node"], "left")
                     .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "simhash-groups")
    named = grouped.groupBy("root").agg(F.min("least").alias("least"))
    known = grouped.select("fingerprint", "root").join(named, "root").select("fingerprint", "least")
    return signed.join(known, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"), "text_hash",
        (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_hash") == F.col("least.text_hash"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group in ``near_duplicates``; of rows equal in id and text, one stays."""
    first = near_duplicates(docs, shingle, max_bits, id_col, text_col).where("first").select(
        F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    rows = keyed(docs, id_col, text_col).select("doc", "id", "text_hash")
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("doc.*")
