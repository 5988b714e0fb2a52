"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.tokens import text_encoder

PIECES_AT_ONCE = 200_000    # pieces, alone or in bins, that a task packs together
SLACK = 256                 # a bin is nearly full when at most 1/SLACK of it is free


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``sizes``: the largest item first, each into the fullest bin that has room for it."""
    open_bins: list[list[list[int]]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set if a bin has r free
    bins = []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, []
            bins.append(into)
        into.append(i)
        room -= size
        if room:
            open_bins[room].append(into)
            rooms |= 1 << room
    return bins


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int | None = 0,
                  id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The token pieces of each document: one, or for more than ``capacity`` tokens several of ``capacity`` each, the
    last of which may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, ``ids``. A null text counts as empty and gives the end id alone.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, row, found = batch.slice(at, 1000), [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.frombuffer(encoder.encode(text), encoder.dtype).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start:start + capacity]
                        row.append(i)
                        found.append((k, start, len(piece), zlib.crc32(piece.tobytes()), piece.view("<i4")))
                columns = list(zip(*found)) if found else [[]] * 5
                arrays = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(columns[0], pa.int32()),
                          *(pa.array(c, pa.int64()) for c in columns[1:4])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays, names = [*arrays, pa.array(columns[4], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _packed(items: pa.Table, capacity: int) -> pa.Table:
    """Pack ``items``, bins of an earlier round among them; ``offset`` is a member's place in its new bin."""
    sizes = items.column("size").to_pylist()
    bins = best_fit(sizes, capacity)
    members = items.column("members").combine_chunks()
    counts = pc.list_value_length(members).to_numpy(zero_copy_only=False)
    flat = members.take(pa.array([i for b in bins for i in b], pa.int64())).flatten()
    ends = np.cumsum([0, *(int(counts[b].sum()) for b in bins)])
    filled = [sum(sizes[i] for i in b) for b in bins]
    size = flat.field("size").to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(size)])
    offset = before[:-1] - np.repeat(before[ends[:-1]], np.diff(ends))
    # The types stay those of the items, field by field, so bins and further items fit into one table.
    flat = pa.StructArray.from_arrays([pa.array(size), pa.array(offset), flat.field("row")], fields=list(flat.type))
    return pa.Table.from_arrays(
        [pa.array(filled, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, type=members.type),
         pa.array([(capacity - n) * SLACK > capacity for n in filled], pa.bool_())],
        schema=items.schema.append(pa.field("underfull", pa.bool_())))


def _pieces(items: pa.Table) -> int:
    """How many pieces the items hold."""
    return pc.sum(pc.list_value_length(items["members"])).as_py() or 0


def pack(pieces: DataFrame, capacity: int = 2048, size_col: str = "length") -> DataFrame:
    """Put rows into as few sequences as best fit finds, none of which is longer than ``capacity``.

    Each task packs the rows of its partition. Bins that are nearly full are done. The underfull bins of many tasks
    meet in fewer tasks and are packed again as items, round after round, until one task has had them all or a round
    has not filled them better. The rows themselves wait in a stored table: only their sizes and numbers are packed, so
    a task's memory doesn't depend on what else the rows hold.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, which take the place of columns of those
    names. Sizes must lie between 1 and ``capacity``. All rows are kept, also repeated ones, and an empty table gives
    an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    whole = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                                 F.monotonically_increasing_id().alias("number")), "pieces")
    size = F.col(f"row.`{size_col}`").cast("long").alias("size")
    items = whole.select(size, F.array(F.struct(size, F.lit(0).cast("long").alias("offset"), F.col("number").alias("row"))).alias("members"))
    schema = f"size long, members {items.schema['members'].dataType.simpleString()}, underfull boolean"

    def round_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(_pieces, held)) < PIECES_AT_ONCE:
                continue
            bins = _packed(pa.concat_tables(held), capacity)
            yield from bins.filter(pc.invert(bins["underfull"])).to_batches(10_000)
            held = [bins.filter(bins["underfull"])]
            if _pieces(held[0]) > PIECES_AT_ONCE // 2:  # they leave room for too few others
                yield from held.pop().to_batches(10_000)
            held = [t.drop_columns(["underfull"]) for t in held]
        if held:
            yield from _packed(pa.concat_tables(held), capacity).to_batches(10_000)

    done, left, tasks = [], None, 0
    while True:
        bins = stored(items.mapInArrow(round_of, schema), "bins")
        done.append(bins.where("not underfull").select("members"))
        items = bins.where("underfull").select("size", "members")
        count, in_bins = items.agg(F.count("*"), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
        if tasks == 1 or count < 2 or (left and count > 0.95 * left):
            done.append(items.select("members"))
            break
        left, tasks = count, -(-in_bins // PIECES_AT_ONCE)
        items = items.repartition(tasks)
    sequences = functools.reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())
    places = sequences.select("sequence_id", F.explode("members").alias("member")).select(
        F.col("member.row").alias("number"), "sequence_id", F.col("member.offset").alias("offset"))
    return whole.join(places, "number").select(*[F.col(f"row.`{c}`") for c in kept], "sequence_id", "offset")
