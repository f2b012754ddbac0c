import datetime as dt
import json
import os

import pytest

from chatpulse.plans import scoring_jobs, store_jobs, topic_jobs

import topic_rules as ref

KNOWN = {"texto", "autor", "autor_id", "message_id", "timestamp", "nombre_canal"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{base}/chat_topic.parquet").collect()]
    lex_rows = [tuple(r) for r in spark.read.parquet(f"{base}/lexicon.parquet")
                .select("term", "task", "label", "weight", "rank").collect()]
    return base, rows, lex_rows


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_redelivery_report(spark, topic):
    base, rows, _ = topic
    groups = {}
    for r in rows:
        ok, obj = ref.parse(r["value"])
        if ok and isinstance(obj, dict) and isinstance(obj.get("message_id"), str):
            groups.setdefault(obj["message_id"], []).append(r)
    expected = {m: (len(g), len({x["value"] for x in g}), min(_utc(x["publish_time"]) for x in g),
                    max(_utc(x["publish_time"]) for x in g)) for m, g in groups.items() if len(g) >= 2}
    got = {r.message_id: (r.deliveries, r.distinct_values, r.first_publish, r.last_publish)
           for r in topic_jobs.redelivery_report(spark, base).collect()}
    assert got == expected


def test_schema_drift(spark, topic):
    base, rows, _ = topic
    expected = {}
    for r in rows:
        ok, obj = ref.parse(r["value"])
        if ok and isinstance(obj, dict):
            for k in set(obj) - KNOWN:
                key = (_utc(r["publish_time"]).date(), k)
                expected[key] = expected.get(key, 0) + 1
    got = {(r.publish_date, r.extra_key): r.n for r in topic_jobs.topic_schema_drift(spark, base).collect()}
    assert got == expected


def test_late_arrival_profile(spark, topic):
    base, rows, _ = topic
    bands = [("0-1s", 1e6), ("1-10s", 1e7), ("10-60s", 6e7), ("1-10min", 6e8), ("10-60min", 3.6e9)]
    expected = {}
    for r in rows:
        c, ts, obj = ref.check(r["value"])
        if c not in ("ok", "empty_text"):
            continue
        pub = r["publish_time"]
        pub_us = int(pub.timestamp()) * 1_000_000 + pub.microsecond
        delay = pub_us - ts
        band = "negative" if delay < 0 else next((n for n, u in bands if delay < u), "1h+")
        chan = obj.get("nombre_canal") if isinstance(obj.get("nombre_canal"), str) else None
        expected[(chan, band)] = expected.get((chan, band), 0) + 1
    got = {(r.nombre_canal, r.band): r.n for r in topic_jobs.late_arrival_profile(spark, base).collect()}
    assert got == expected


def test_label_mode_compare(spark, topic):
    base, rows, lex_rows = topic
    first = {}
    for r in sorted(rows, key=lambda r: (r["topic_partition"], r["topic_offset"])):
        status, sent, _e, _ms, mid, chan = ref.outcome(r["value"], lex_rows)
        if status == "ok" and mid is not None and mid not in first:
            first[mid] = (chan, sent)
    expected = {}
    for chan, sent in first.values():
        lit = "desconocido" if sent in ("positivo", "negativo", "neutral") else sent
        expected[(chan, sent, lit)] = expected.get((chan, sent, lit), 0) + 1
    got = {(r.nombre_canal, r.corrected, r.literal): r.n for r in topic_jobs.label_mode_compare(spark, base).collect()}
    assert got == expected


def test_dead_letter_reprocess(spark, topic, data_root):
    base, _rows, lex_rows = topic
    feed = [r.asDict() for r in spark.read.parquet(f"{base}/processed_feed.parquet").collect()]
    expected = {}
    for r in feed:
        ok, obj = ref.parse(r["value"])
        if ok and isinstance(obj, dict) and "error" in obj and "mensaje_original" in obj and "sentimiento" not in obj:
            if isinstance(obj["mensaje_original"], str):
                status, sent, _err, *_ = ref.outcome(obj["mensaje_original"], lex_rows)
                expected[(r["topic_partition"], r["topic_offset"])] = (obj["error"], status, sent)
    got = {(r.topic_partition, r.topic_offset): (r.old_error, r.status, r.sentimiento)
           for r in store_jobs.dead_letter_reprocess(spark, base).collect()}
    assert got == expected
    assert all(s == "dead_letter" for (_e, s, _l) in got.values() if _e == "Formato JSON inválido")


def test_feed_publish_round_trip(spark, topic):
    base = topic[0]
    raw = spark.read.parquet(f"{base}/chat_raw.parquet").collect()
    published = [json.loads(r.value) for r in scoring_jobs.chat_feed_publish(spark, base).collect()]
    assert len(published) == len(raw)

    def source(r):
        a = r.author
        return (r.message, a.name if a else None, a.id if a else None, r.message_id, r.timestamp, r.feed_channel)
    expected = sorted((source(r) for r in raw), key=repr)
    got = sorted(((p["texto"], p["autor"], p["autor_id"], p["message_id"], p["timestamp"], p["nombre_canal"])
                  for p in published), key=repr)
    assert got == expected
    assert all(set(p) == KNOWN for p in published)
