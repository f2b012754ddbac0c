import math
import os

import pytest
from pyspark.sql import functions as F

from chatpulse.operators import sketches as K
from chatpulse.operators import store as S
from chatpulse.plans import dashboards, scoring_jobs


@pytest.fixture(scope="module")
def store_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    return S.current_store(spark.read.parquet(f"{base}/processed_feed.parquet"),
                           ["nombre_canal", "autor_id", "texto", "event_date"]).cache()


def test_heavy_hitters_within_bounds(spark, store_rows):
    rows = store_rows.where("autor_id IS NOT NULL")
    n = rows.count()
    true = {r.autor_id: r.c for r in rows.groupBy("autor_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = K.heavy_hitters(rows.repartition(7), "autor_id").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(true[r.autor_id] - r.estimate) <= 0.001 * n
    twentieth = sorted(true.values(), reverse=True)[19]
    must = {a for a, c in true.items() if c > twentieth + 0.002 * n}
    assert must <= {r.autor_id for r in got}


def test_heavy_hitters_track_few_of_many(spark):
    # made-up ids: one holds a fifth of the rows, the others occur once
    ids = spark.range(25_000).selectExpr("CASE WHEN id % 5 = 0 THEN 'hot' ELSE concat('u', id) END AS k")
    top = K.heavy_hitters(ids, "k", top=3, tracked=100).collect()
    assert len(top) <= 3 and top[0].k == "hot" and abs(top[0].estimate - 5000) <= 25_000 * 4 / 100


def test_pairs_of_thousands_of_channels(spark):
    channels = spark.range(6000).selectExpr("concat('c', id) AS nombre_canal", "id AS size")
    pairs = K.channel_pairs(channels)
    per_task = pairs.withColumn("task", F.spark_partition_id()).groupBy("task").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("channel_a") < F.col("channel_b"), 1)).alias("ordered")).collect()
    assert sum(r.n for r in per_task) == sum(r.ordered for r in per_task) == 6000 * 5999 // 2
    assert len(per_task) > 4 and max(r.n for r in per_task) < 6000 * 5999 // 4


def test_approx_unique_authors_bounds(spark, store_rows):
    for r in K.approx_unique_authors(store_rows).collect():
        assert abs(r.approx_authors - r.exact_authors) <= max(1.0, 0.05 * r.exact_authors)
    daily = K.daily_author_sketches(store_rows)
    merged = {r.nombre_canal: r.approx_authors for r in K.merged_author_estimate(daily).collect()}
    exact = {r.nombre_canal: r.a for r in store_rows.groupBy("nombre_canal").agg(
        F.countDistinct("autor_id").alias("a")).collect()}
    for ch, est in merged.items():
        assert abs(est - exact[ch]) <= max(1.0, 0.05 * exact[ch])


def test_overlap_estimates_near_exact(spark, store_rows):
    exact = {(r.channel_a, r.channel_b): r for r in K.audience_overlap(store_rows).collect()}
    approx = K.audience_overlap_approx(store_rows).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.channel_a, r.channel_b)]
        assert e.union_n == e.inter_n + e.a_only + e.b_only
        tol = 0.05 * e.union_n + (1 if e.union_n < 20 else 0)
        for est, val in ((r.union_est, e.union_n), (r.inter_est, e.inter_n), (r.a_only_est, e.a_only),
                         (r.b_only_est, e.b_only)):
            assert abs(est - val) <= tol


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return positions and min(abs(k - target) for k in positions) <= 0.01 * n


def test_length_quantiles_rank_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    store_rows = S.current_store(spark.read.parquet(f"{base}/processed_feed.parquet"), ["nombre_canal", "texto"])
    lengths = {}
    for r in store_rows.where("texto IS NOT NULL").select("nombre_canal", F.length("texto").alias("l")).collect():
        lengths.setdefault(r.nombre_canal, []).append(r.l)
    for r in dashboards.message_length_quantiles(spark, base).collect():
        vals = sorted(lengths[r.nombre_canal])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.nombre_canal, q, v)


def test_latency_quantiles_rank_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    replies = spark.read.parquet(f"{base}/model_replies.parquet").collect()
    by_class = {}
    for r in replies:
        s = r.http_status
        cls = "transport" if s is None else f"{s // 100}xx"
        by_class.setdefault(cls, []).append(r.latency_ms)
    for r in scoring_jobs.model_latency_quantiles(spark, base).collect():
        vals = sorted(by_class[r.status_class])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.status_class, q, v)


def test_heavy_hitters_with_a_third_on_one_key(spark):
    import random
    rng = random.Random(5)
    # made-up author ids: one bot with a third of the rows, 20000 others drawn at random
    ids = ["bot"] * 20000 + [f"u{rng.randrange(20000)}" for _ in range(40000)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(a,) for a in ids], "autor_id string").repartition(16)
    n = len(ids)
    true = {}
    for a in ids:
        true[a] = true.get(a, 0) + 1
    got = K.heavy_hitters(df, "autor_id").collect()
    assert got[0].autor_id == "bot" and got[0].rank == 1
    for r in got:
        assert abs(true[r.autor_id] - r.estimate) <= 0.001 * n
