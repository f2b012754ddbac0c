import datetime as dt
import re

import numpy as np
import pytest

from chatpulse.operators import graph as G
from chatpulse.operators import store as S
from chatpulse.plans import store_jobs


@pytest.fixture(scope="module")
def store_rows(spark, sf001):
    return S.current_store(spark.read.parquet(f"{sf001}/processed_feed.parquet"), ["autor_id", "autor", "texto"])


def brute_edges(rows):
    handles = {}
    for r in rows:
        if r.autor_id is not None and r.autor is not None:
            handles.setdefault(re.sub(r"\s+", "", r.autor), set()).add(r.autor_id)
    edges = {}
    for r in rows:
        if r.autor_id is None or r.texto is None:
            continue
        for tok in re.split(r"\s+", r.texto):
            if tok.startswith("@"):
                for dst in handles.get(tok[1:], ()):
                    if dst != r.autor_id:
                        edges[(r.autor_id, dst)] = edges.get((r.autor_id, dst), 0) + 1
    return edges


def test_edges_match_brute_force(spark, store_rows):
    rows = store_rows.collect()
    got = {(r.src, r.dst): r.w for r in G.mention_edges(store_rows).collect()}
    assert got == {k: float(v) for k, v in brute_edges(rows).items()}
    assert got


def test_rank_matches_power_iteration(spark, store_rows):
    edges = brute_edges(store_rows.collect())
    nodes = sorted({u for e in edges for u in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (u, _v), w in edges.items():
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for (u, v), w in edges.items():
            nxt[idx[v]] += 0.85 * r[idx[u]] * w / out[idx[u]]
        done = np.abs(nxt - r).max() < 1e-12
        r = nxt
        if done:
            break
    got = {row.autor_id: row.rank for row in G.mention_rank(spark, G.mention_edges(store_rows)).collect()}
    assert set(got) == set(nodes)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(spark, store_rows):
    edges = brute_edges(store_rows.collect())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in {u for e in edges for u in e}:
        groups.setdefault(find(node), []).append(node)
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.autor_id: (r.component, r.size) for r in G.mention_components(G.mention_edges(store_rows)).collect()}
    assert got == expected


def test_watermark_audit_matches_sequential_scan(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/processed_feed.parquet")
    rows = S.ingest_rows(feed, ["nombre_canal", "event_time", "event_date"], keep=S.PUBLISH_ORDER).collect()
    rows.sort(key=lambda r: (r.publish_time, r.topic_partition, r.topic_offset))
    expected, best = {}, None
    for r in rows:
        key = (r.nombre_canal, r.event_date)
        rec, beh, lag = expected.get(key, (0, 0, None))
        window_end = r.event_time.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        behind = best is not None and window_end <= best - dt.timedelta(minutes=10)
        if behind:
            lag_s = (best - r.event_time) // dt.timedelta(seconds=1)
            lag = lag_s if lag is None else max(lag, lag_s)
        expected[key] = (rec + 1, beh + int(behind), lag)
        best = r.event_time if best is None else max(best, r.event_time)
    got = {(r.nombre_canal, r.event_date): (r.records, r.behind, r.max_lag_s)
           for r in store_jobs.watermark_late_records(spark, sf001).collect()}
    assert got == expected
    assert any(v[1] for v in got.values())


def test_prior_max_is_partition_independent(spark):
    from chatpulse.operators.ordered import prior_max
    rows = [(i // 7, i % 3, i, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "publish_time long, topic_partition int, topic_offset long, v double")
    expected, best = {}, None
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[r[2]] = best
        best = r[3] if best is None else max(best, r[3])
    for slices in (1, 3, 16):
        got = {r.topic_offset: r.prior_max for r in prior_max(spark, df, "v", slices=slices).collect()}
        assert got == expected


def test_hot_handle_graph(spark):
    # made-up store rows: 2000 authors all mention the same bot, a few mention each other
    rows = [("bot", "El Bot", "hola a todos")]
    rows += [(f"u{i}", f"user {i}", f"@ElBot saludos @user{(i + 1) % 5}") for i in range(2000)]
    store_rows = spark.createDataFrame(rows, "autor_id string, autor string, texto string").repartition(11)
    edges = {(r.src, r.dst): r.w for r in G.mention_edges(store_rows).collect()}
    assert edges == {k: float(v) for k, v in brute_edges(store_rows.collect()).items()}
    assert sum(1 for (_s, d) in edges if d == "bot") == 2000
    comps = {r.autor_id: (r.component, r.size) for r in G.mention_components(G.mention_edges(store_rows)).collect()}
    assert set(comps.values()) == {("bot", 2001)}


def test_prior_max_with_a_hot_publish_time(spark):
    from chatpulse.operators.ordered import prior_max
    # made-up records: a third share one publish time (a burst), the rest spread out
    rows = [(100 if i % 3 == 0 else i, i % 4, i, float((i * 7919) % 1009)) for i in range(3000)]
    df = spark.createDataFrame(rows, "publish_time long, topic_partition int, topic_offset long, v double")
    expected, best = {}, None
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[r[2]] = best
        best = r[3] if best is None else max(best, r[3])
    got = {r.topic_offset: r.prior_max for r in prior_max(spark, df, "v", slices=8).collect()}
    assert got == expected
