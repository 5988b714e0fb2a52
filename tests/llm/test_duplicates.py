"""Duplicate lines, passages, documents and benchmark items against brute force, on rows made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.llm import passages, simhash
from halfstar.llm.components import components
from halfstar.llm.contamination import drop_contaminated, find_items
from halfstar.llm.fingerprints import add_fingerprint, likeness
from halfstar.llm.lines import drop_common_lines
from halfstar.llm.passages import drop_repeated_passages
from halfstar.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(500)}" for _ in range(n)]


@pytest.mark.parametrize("bucket", [5000, 1])
def test_passages(spark, docs, odd_rows, monkeypatch, bucket):
    monkeypatch.setattr(passages, "BUCKET", bucket)
    shared = prose(0, 70)
    rows = odd_rows + [(10 + k, " ".join(prose(k, 40 + k) + shared[k % 5:] + prose(-k, 30))) for k in range(12)]
    rows += [(40, rows[-1][1]), (41, " ".join(["again"] * 200)), (42, " ".join(["again"] * 70))]
    got = drop_repeated_passages(docs(rows)).collect()
    first, want = {}, []
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    for i, text in order:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for i, text in order:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] != i:
                gone |= set(range(k, k + 50))
        want.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(r.text.split())) for r in got) == sorted(want)
    assert {r.words for r in got} == {7}
    assert drop_repeated_passages(docs([])).count() == 0


@pytest.mark.parametrize("block,few", [(20_000, 8), (3, 1)])
def test_near_duplicates(spark, docs, odd_rows, monkeypatch, block, few):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "FEW", few)
    base = prose(1, 300)
    rows = list(odd_rows)
    for k in range(60):
        words = list(base)
        for j in range(k % 4):
            words[(k * 7 + j * 31) % 300] = f"new{k}"
        rows.append((100 + k, " ".join(words)))
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 4) for a in range(len(rows))]
    want = sorted((str(i), f"{prints[a]:016x}", str(min((rows[b][0] for b in range(len(rows)) if group[b] == group[a] and rows[b][0] is not None),
                                                         default=None))) for a, (i, _) in enumerate(rows))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in near_duplicates(docs(rows)).collect()) == want
    assert drop_near_duplicates(docs(rows)).count() == len(set(group))
    assert near_duplicates(docs([])).count() == 0


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7), (102, 100)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {101: 100, 102: 100}


def test_common_lines(spark, docs, odd_rows):
    rows = odd_rows + [(20 + k, f"own {k}\n Footer LINE \nend {k}") for k in range(10)]
    got = {r.doc_id: r for r in drop_common_lines(docs(rows), min_docs=10).collect()}
    assert got[20].text == "own 0\nend 0" and (got[20].n_lines, got[20].n_dropped) == (3, 1)
    assert got[1].text == "" and (got[1].n_lines, got[1].n_dropped) == (1, 0)
    assert got[4].text == dict(odd_rows)[4]
    kept = drop_common_lines(docs(rows[:-1]), min_docs=10)
    assert kept.where("n_dropped > 0").count() == 0 and kept.count() == len(rows) - 1
    assert drop_common_lines(docs([])).count() == 0


def test_common_lines_against_counts(spark, docs, odd_rows):
    rng = random.Random(4)
    rows = odd_rows + [(100 + k, "\n".join(rng.choice([" Menu", "menu\t", "", "Imprint", f"l{rng.randrange(40)}"]) for _ in range(30))) for k in range(60)]
    rows += [(300 + k, "\n".join(f"long {n % 50_000}" for n in range(100_000)) + f"\nend {k}") for k in range(3)]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    seen = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")})
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 3]
        want.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_common_lines(docs(rows), min_docs=3).collect()
    assert sorted((str(r.doc_id), r.text or "", r.n_lines, r.n_dropped) for r in got) == sorted(want)


def test_items_in_scripts_without_blanks(spark, docs):
    items = spark.createDataFrame([(1, "北京是中国的首都"), (2, "東京は日本の首都です")], "item_id long, text string")
    rows = docs([(1, "大家都知道北京是中国的首都。"), (2, "首都的北京")]).withColumn("found_id", F.lit(1))
    assert [(r.doc_id, r.item_id) for r in find_items(rows, items).collect()] == [(1, 1)]
    kept = drop_contaminated(rows, items)
    assert kept.columns == rows.columns and [r.doc_id for r in kept.collect()] == [2]
    assert drop_contaminated(rows, items, min_words=9).count() == 2


def test_benchmark_items(spark, docs, odd_rows):
    items = [(k, " ".join(prose(1000 + k, 12 + 9 * k))) for k in range(5)] + [(8, None), (9, "")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    clean = " ".join(prose(3, 900))
    changed = items[4][1].split()
    changed[0] = "else"
    rows = odd_rows + [(50 + k, clean + " " + t.upper() + ". " + clean) for k, t in items[:5]]
    rows += [(60, clean), (61, clean + " " + " ".join(changed)), (62, " ".join(items[3][1].split()[:12]))]
    found = {(r.doc_id, r.item_id) for r in find_items(docs(rows), tests).collect()}
    assert found == {(50 + k, k) for k in range(5)} | {(61, 4)}
    assert drop_contaminated(docs(rows), tests).count() == len(rows) - 6
    assert find_items(docs([]), tests).count() == 0
    assert find_items(docs(rows), tests.limit(0)).count() == 0


def test_short_items_inside_documents(spark, docs, odd_rows):
    rows = odd_rows + [(70, "One two, THREE four five six seven"), (71, "two one"), (72, "one two"), (73, "stone two three")]
    items = [(1, "two three"), (2, "one"), (3, "three four five six"), (4, "six five"), (5, "One, two!"), (6, ""), (7, None),
             (8, "one two three four five")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.containment) for r in find_items(docs(rows), tests).collect())
    assert found == [(70, 1, 1.0), (70, 2, 1.0), (70, 3, 1.0), (70, 5, 1.0), (70, 8, 1.0), (71, 2, 1.0), (72, 2, 1.0), (72, 5, 1.0), (73, 1, 1.0)]
    assert drop_contaminated(docs(rows), tests).count() == len(odd_rows)


def test_fingerprints_estimate_likeness(spark, docs, odd_rows):
    words = [f"u{k}" for k in range(1000)]
    rows = odd_rows + [(30, " ".join(words)), (31, " ".join(words[:500] + [f"v{k}" for k in range(500)]))]
    out = add_fingerprint(docs(rows), "text", "bins")
    pair = out.where("doc_id = 30").selectExpr("bins a").crossJoin(out.where("doc_id = 31").selectExpr("bins b"))
    assert abs(pair.select(likeness("a", "b")).first()[0] - 1 / 3) < 0.12
    got = [(r.doc_id, tuple(r.bins)) for r in out.collect()]
    assert len(got) == len(rows) and len({b for i, b in got if i in (None, 1, 2, 3)}) == 1
    assert add_fingerprint(docs([]), "text", "bins").count() == 0
