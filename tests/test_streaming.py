"""Streaming jobs over several files, with a restart, against the batch result."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from halfstar.operators.cleaning import clean_ratings
from halfstar.plans import streams
from halfstar.sources import RATINGS_SCHEMA, accepted_ratings, parse_rating_lines
from halfstar.streaming.ingest import ingest_rating_stream
from halfstar.streaming.item_stats import run_item_stats_stream

# Made-up rating batches: re-ratings, an exact repeat, a late row with an
# older ts, an off-scale and a NULL score, and a NULL ts.
BATCHES = [
    [(1, 10, 4.0, 100), (2, 10, 3.0, 100), (3, 20, 5.0, 100)],
    [(1, 10, 2.0, 200), (1, 10, 2.0, 200), (2, 20, 6.0, 300), (4, 30, None, 50)],
    [(1, 10, 5.0, 150), (3, 20, 1.0, None), (2, 10, 3.5, 400)],
    [(5, 30, 4.5, 10), (3, 20, 3.0, 90), (5, 30, 0.5, 10)],
]


def _write(folder, k, rows):
    cols = list(zip(*rows))
    t = pa.table({"user_id": pa.array(cols[0], pa.int64()), "item_id": pa.array(cols[1], pa.int64()),
                  "rating": pa.array(cols[2], pa.float64()), "ts": pa.array(cols[3], pa.int64())})
    pq.write_table(t, os.path.join(folder, f"part-{k:03d}.parquet"))


def _batch_stats(spark, batches):
    rows = [r for b in batches for r in b]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    v = clean_ratings(df)
    return sorted((r[0], r[1], round(r[2], 9)) for r in v.groupBy("item_id").agg(
        F.count("*"), F.avg("rating")).collect())


def _stream_stats(df):
    return sorted((r[0], r[1], round(r[2], 9)) for r in df.collect())


def test_item_stats_stream_with_restart(spark):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    for k, b in enumerate(BATCHES[:3]):
        _write(src, k, b)
    out = run_item_stats_stream(spark, src, work, os.path.join(work, "ckpt"))
    assert _stream_stats(out) == _batch_stats(spark, BATCHES[:3])
    _write(src, 3, BATCHES[3])
    out = run_item_stats_stream(spark, src, work, os.path.join(work, "ckpt"))
    assert _stream_stats(out) == _batch_stats(spark, BATCHES)
    out = run_item_stats_stream(spark, src, work, os.path.join(work, "ckpt"))
    assert _stream_stats(out) == _batch_stats(spark, BATCHES)


LINE_BATCHES = [["1::2::3::100", "bad line", "1::2::3::100"], ["2::3::4.5::200\r", "3::4::9::1"],
                ["", "4::5::0.5::0"]]


def test_rating_ingest_stream_with_restart(spark):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    for k, b in enumerate(LINE_BATCHES[:2]):
        pq.write_table(pa.table({"line": b}), os.path.join(src, f"part-{k:03d}.parquet"))
    ingest_rating_stream(spark, src, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    pq.write_table(pa.table({"line": LINE_BATCHES[2]}), os.path.join(src, "part-002.parquet"))
    got = ingest_rating_stream(spark, src, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    lines = spark.createDataFrame([(x,) for b in LINE_BATCHES for x in b], "line string")
    want = accepted_ratings(parse_rating_lines(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rejected = spark.read.parquet(os.path.join(work, "out")).where("status = 'rejected'").count()
    assert rejected == 3


def test_replaced_tables_are_read_again(spark, tmp_path):
    """A stream reads what was added; once a file is replaced, it holds the new table's rows alone."""
    def write(lines, name="part-0"):
        folder = tmp_path / "rating_lines.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(pa.table({"line": lines}), folder / f"{name}.parquet")

    def run():
        return sorted(tuple(r) for r in streams.streaming_rating_ingest(spark, str(tmp_path)).collect())

    write(["1::2::3::100", "bad"])
    assert run() == run() == [(1, 2, 3.0, 100)]
    write(["5::6::4::100"], "part-1")
    assert run() == [(1, 2, 3.0, 100), (5, 6, 4.0, 100)]
    write(["7::8::1.5::100", "9::8::1.5::100"])
    assert run() == run() == [(5, 6, 4.0, 100), (7, 8, 1.5, 100), (9, 8, 1.5, 100)]
