"""Token files and packing: round trips and laws on rows made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from halfstar.llm.frames import read_frames, read_tokens, write_tokens
from halfstar.llm import packing
from halfstar.llm.packing import best_fit, cut_documents, pack
from halfstar.llm.tokens import TextEncoder

TEXTS = ["", " ", "\n", "a\nb", "\n\na  b \n", "don't you's 12a3", "a\tb c", "İstanbul ΟΔΟΣ é a ̈b", "x\x1cy z", "<|endoftext|> ok", "a b " * 50,
         "one <|endoftext|> two", "a<|startoftext|>b  <|endoftext|>\nc", "one <|EndOfText|> two", "<|ENDOFTEXT|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_json, name):
    plain = Tokenizer.from_str(tokenizer_json(name))
    encoder = TextEncoder(tokenizer_json(name))
    for text in TEXTS * 2:
        want = plain.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want


def test_files_hold_every_document_in_order(spark, docs, odd_rows, tokenizer_json):
    json = tokenizer_json("byte_bpe_50k.json")
    files = write_tokens(docs(odd_rows), json)
    got = read_tokens(files).orderBy("start").collect()
    encoder = TextEncoder(json)
    assert [r.doc_id for r in got] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    want = sorted(np.frombuffer(encoder.encode(t), encoder.dtype).tolist() for _, t in odd_rows)
    assert sorted(r.ids for r in got) == want
    assert [r.doc_id for r in read_tokens(files, wanted=[4]).collect()] == [4]
    assert read_tokens(write_tokens(docs([]), json)).count() == 0


def test_damage_is_found(spark, docs, tokenizer_json):
    path = write_tokens(docs([(1, "some words")]), tokenizer_json("byte_bpe_50k.json")).first().file
    local = path.removeprefix("file://").removeprefix("file:")
    with open(local, "r+b") as f:
        data = bytearray(f.read())
        data[-13] ^= 1  # in the checksum
        f.seek(0)
        f.write(data)
    with pytest.raises(ValueError):
        list(read_frames(path))


def test_best_fit():
    assert [[5, 3] for _ in range(2)] == [[[5, 3, 5, 3][i] for i in b] for b in best_fit([5, 3, 5, 3], 8)]


def laws(rows):
    """Check that all sequences are gapless and short enough; return how many there are."""
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for members in bins.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= 2048
    return len(bins)


def test_packing_keeps_all_pieces(spark, docs, odd_rows, tokenizer_json):
    pieces = cut_documents(docs(odd_rows).repartition(3), tokenizer_json("word_bpe_49k.json"))
    got = pack(pieces).collect()
    laws(got)
    key = lambda r: (str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32)
    assert sorted(map(key, got)) == sorted(map(key, pieces.collect()))
    assert pack(cut_documents(docs([]), tokenizer_json("word_bpe_49k.json"))).count() == 0


def test_packing_in_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 500)
    rows = [(1 + k * 7919 % 700, k, [k] * 20) for k in range(6000)]
    got = pack(spark.createDataFrame(rows, "length int, row int, ids array<int>").repartition(6)).collect()
    assert sorted((r.length, r.row, r.ids) for r in got) == sorted(rows)
    assert laws(got) <= 1.03 * sum(r[0] for r in rows) / 2048


def test_packing_more_pieces_than_a_task_packs_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 500)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "100")
    try:
        rows = [(1 + k * 7919 % 700, k) for k in range(6000)]
        got = pack(spark.createDataFrame(rows, "length int, row int").repartition(2)).collect()
    finally:
        spark.conf.set(batch, before)
    assert sorted((r.length, r.row) for r in got) == sorted(rows)
    assert laws(got) <= 1.03 * sum(r[0] for r in rows) / 2048


def test_packing_fills_sequences(spark):
    random.seed(1)
    sizes = [(random.randrange(1, 1500), k) for k in range(20_000)]
    got = pack(spark.createDataFrame(sizes, "length int, offset int").repartition(8)).collect()
    assert len(got) == len(sizes)
    assert laws(got) <= 1.01 * sum(n for n, _ in sizes) / 2048
