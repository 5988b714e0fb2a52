"""Files of token ids in which each document can be read without decompressing the others.

A file is a run of zstandard frames, one for each document, in the order of the documents. After them come two
frames that decompressors skip: the documents' keys, and the seek table of the public seekable zstandard format, which
gives each frame's compressed and raw length and the low 32 bits of the XXH64 of its raw bytes.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import new_folder, stored
from halfstar.llm.tokens import text_encoder

KEYS_MAGIC = 0x184D2A50     # skippable frame with the keys
TABLE_MAGIC = 0x184D2A5E    # skippable frame with the seek table
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80            # flag: the table holds checksums
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("check", "<u4")])
FOOTER = struct.Struct("<IBI")
FILE_BYTES = 256 << 20
FILE_LIST = pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def _low_hash(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


class FrameWriter:
    """Write one file; ``path`` is a path or URL that pyarrow's file systems know."""

    def __init__(self, path: str, dtype: np.dtype):
        from pyarrow.fs import FileSystem

        fs, inner = FileSystem.from_uri(path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = fs.open_output_stream(inner, compression=None)
        self.path, self.dtype, self.size, self.n_tokens = path, dtype, 0, 0
        self.keys: list = []
        self.entries: list[tuple[int, int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, key, ids: bytes) -> None:
        packed = self.packer.compress(ids)
        self.out.write(packed)
        self.keys.append(key)
        self.entries.append((len(packed), len(ids), _low_hash(ids)))
        self.size += len(packed)
        self.n_tokens += len(ids) // self.dtype.itemsize

    def close(self) -> None:
        keys = self.packer.compress(json.dumps({"dtype": self.dtype.str, "keys": self.keys}).encode())
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", KEYS_MAGIC, len(keys)) + keys)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.out.close()


def read_frames(path: str, wanted: set | None = None) -> Iterator[tuple[object, int, np.ndarray]]:
    """Yield (key, ids before the document in this file, ids), of all documents or only of the ``wanted`` keys.

    Frames that aren't wanted are neither read nor decompressed. Raises ValueError where a checksum doesn't fit.
    """
    from pyarrow.fs import FileSystem

    fs, inner = FileSystem.from_uri(path)
    with fs.open_input_file(inner) as f:
        f.seek(f.size() - FOOTER.size)
        count, _, magic = FOOTER.unpack(f.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table in {path}")
        f.seek(f.size() - FOOTER.size - count * ENTRY.itemsize)
        table = np.frombuffer(f.read(count * ENTRY.itemsize), ENTRY)
        at = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
        f.seek(int(at[-1]))
        _, length = struct.unpack("<II", f.read(8))
        unpack = zstandard.ZstdDecompressor().decompress
        head = json.loads(unpack(f.read(length)))
        dtype = np.dtype(head["dtype"])
        start = np.concatenate([[0], np.cumsum(table["raw"], dtype=np.int64)]) // dtype.itemsize
        place = -1
        for i, key in enumerate(head["keys"]):
            if wanted is not None and key not in wanted:
                continue
            if place != i:
                f.seek(int(at[i]))
            place = i + 1
            raw = unpack(f.read(int(table["packed"][i])), max_output_size=int(table["raw"][i]))
            if _low_hash(raw) != table["check"][i]:
                raise ValueError(f"damaged frame {i} in {path}")
            yield key, int(start[i]), np.frombuffer(raw, dtype)


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int | None = 0, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and write its ids, in ascending order of ``id_col``, to files in ``folder``.

    Returns the list of files in order: ``file``, ``place``, ``n_docs``, ``n_tokens`` and ``start``, the number of
    ids in the files before. Only files of finished tasks are listed; one that a lost task left is never read.
    ``folder`` is a new one in the shared folder unless given. Keys are integers or strings.

    A null text counts as empty and gives the end id alone. Null keys come first, rows with equal keys follow in the
    order of a hash of the text, and all are kept. An empty table gives an empty list.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, n, out = text_encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), 0, None

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": out.path, "part": part, "number": n, "n_docs": len(out.keys),
                                                "n_tokens": out.n_tokens}], FILE_LIST)

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                if out is None:
                    out = FrameWriter(f"{folder}/{part:06d}-{n:04d}-{uuid.uuid4().hex}.zst", encoder.dtype)
                out.add(key, encoder.encode(text))
                if out.size >= FILE_BYTES:
                    yield done()
                    n, out = n + 1, None
        if out is not None:
            yield done()

    files = stored(ordered.mapInArrow(write, "file string, part int, number int, n_docs long, n_tokens long"), "token-file-list")
    order = Window.orderBy("part", "number")  # one row for each file
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return files.select("file", F.row_number().over(order).alias("place"), "n_docs", "n_tokens",
                        F.coalesce(before, F.lit(0)).alias("start"))


def read_tokens(files: DataFrame, key_type: str = "long", wanted: list | None = None, with_ids: bool = True) -> DataFrame:
    """The documents in ``files``, a list that ``write_tokens`` returned; all, or only those with the ``wanted`` keys.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, if asked for, ``ids``.
    """
    keys = None if wanted is None else set(wanted)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for batch in batches:
                for file, first in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                    for key, start, ids in read_frames(file, keys):
                        yield (key, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), ids.astype(np.int32))[:len(names)]

        found = documents()
        while rows := list(islice(found, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    schema = f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "place").mapInArrow(read, schema)
