"""Merkle proofs against a tree built in plain Python, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from halfstar.llm.manifest import add_proofs, folded, row_digest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(leaves, fanout):
    """The root, and for each leaf the digests before and after it on every level."""
    paths, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, path in enumerate(paths):
            first = place[i] // fanout * fanout
            run = level[first:first + fanout]
            path.append(("".join(run[:place[i] - first]), "".join(run[place[i] - first + 1:])))
            place[i] //= fanout
        level = [digest(*level[k:k + fanout]) for k in range(0, len(level), fanout)]
    return level[0], paths


def expected(rows, fanout):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(field, r)))):
        groups.setdefault(r[1], []).append(r)
    trees = [(k, *grown([digest(*map(field, r)) for r in groups[k]], fanout)) for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))]
    root, upper = grown([t[1] for t in trees], fanout)
    return sorted((str(r), subroot, root, digest(*[a + b for a, b in path + up]))
                  for (k, subroot, paths), up in zip(trees, upper) for r, path in zip(groups[k], paths))


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def rows_of(sizes):
    rng = random.Random(2)
    return [(i, group, rng.choice([None, "", "Text", "text É"]), 7) for group, n in sizes.items() for i in rng.sample(range(10 ** 6), n)]


@pytest.mark.parametrize("sizes,fanout", [
    ({"en": 300, None: 1, "é": 9, "z": 64, "": 8}, 8), ({"en": 1}, 8), ({"en": 70}, 8), ({None: 1, "a": 1}, 8),
    ({str(k): k % 4 + 1 for k in range(20)}, 3)])
def test_proofs(spark, sizes, fanout):
    rows = rows_of(sizes)
    if len(rows) > 300:  # repeated rows, ids that are null or shared, and a large one
        rows += [rows[0], rows[0], (None, "en", None, 7), (None, "en", "a", 7), (rows[1][0], "en", "b", 7), (2 ** 62 + 1, "en", "c", 7)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree int")
    out = add_proofs(df.withColumn("leaf", row_digest(*df.columns)), fanout=fanout)
    got = out.select(*df.columns, "subroot", "root", F.sha2(siblings("proof"), 256), folded("leaf", "proof"),
                     folded(row_digest("doc_id", "lang", F.lit("changed"), "tree"), "proof")).collect()
    assert sorted((str(tuple(r[:4])), *r[4:7]) for r in got) == expected(rows, fanout)
    assert all(r[7] == r[5] != r[8] for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, leaf string, root string")
    out = add_proofs(df)
    assert out.count() == 0 and out.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
