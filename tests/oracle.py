"""Run reference SQL in DuckDB over the landed tables and compare with Spark results."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["chat_raw", "chat_topic", "processed_feed", "rescored", "model_replies", "lexicon", "channels",
          "annotations"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, cols):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, base, sql):
    cols, expected = duckdb_rows(base, sql)
    got = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    exp = normalized(expected, cols)
    act = normalized(got, cols)
    if exp != act:
        missing = [r for r in exp if r not in set(act)][:5]
        extra = [r for r in act if r not in set(exp)][:5]
        raise AssertionError(f"{len(exp)} expected vs {len(act)} rows; missing {missing}; extra {extra}")
