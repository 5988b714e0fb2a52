"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
from collections import Counter

import duckdb

TABLES = ("ratings", "films", "rating_lines", "film_lines")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return norm(float(v))
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, folder, sql):
    cols, rows = duck_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
