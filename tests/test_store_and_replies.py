import io
import json
import os
import sys

import pytest
import urllib3
from pyspark.sql import functions as F

from chatpulse.operators import store as S
from chatpulse.operators.endpoint import EndpointSession
from chatpulse.plans import model_jobs, scoring_jobs, store_jobs

import topic_rules as ref


def test_upsert_laws(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/processed_feed.parquet")
    once = {tuple(r) for r in S.current_store(feed).collect()}
    twice = {tuple(r) for r in S.current_store(feed.unionByName(feed)).collect()}
    assert once == twice
    # merging in publish-order batches equals merging everything at once
    rows = S.ingest_rows(feed, keep=S.PUBLISH_ORDER)
    cut = feed.approxQuantile("topic_offset", [0.5], 0.0)[0]
    first = S.merge_latest(rows.where(F.col("topic_offset") <= cut), S.STORE_COLUMNS)
    second = rows.where(F.col("topic_offset") > cut)
    carried = first.join(rows.select("message_id", *S.PUBLISH_ORDER), "message_id").select(
        *S.STORE_COLUMNS, *S.PUBLISH_ORDER)
    merged = S.merge_latest(carried.unionByName(second.select(*S.STORE_COLUMNS, *S.PUBLISH_ORDER)), S.STORE_COLUMNS)
    assert {tuple(r) for r in merged.collect()} == once
    ids = [r.message_id for r in S.current_store(feed, ["message_id"]).collect()]
    assert len(ids) == len(set(ids))


def test_backfill_replaces_covered_days(spark, sf001):
    out = store_jobs.processed_store_backfill(spark, sf001).collect()
    rescored = spark.read.parquet(f"{sf001}/rescored.parquet")
    days = {r.d for r in rescored.select(F.to_date(F.timestamp_millis("event_ms")).alias("d")).distinct().collect()}
    assert days
    assert all(r.origin == "backfill" for r in out if r.event_date in days)
    assert all(r.origin == "stream" for r in out if r.event_date not in days)
    assert sum(r.origin == "backfill" for r in out) == rescored.distinct().count()
    again = store_jobs.processed_store_backfill(spark, sf001).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, out), key=repr)
    in_memory = S.backfill(S.current_store(spark.read.parquet(f"{sf001}/processed_feed.parquet")), rescored)
    assert sorted(map(tuple, in_memory.collect()), key=repr) == sorted(map(tuple, out), key=repr)


def test_degraded_rescore(spark, sf001):
    lex_rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/lexicon.parquet")
                .select("term", "task", "label", "weight", "rank").collect()]
    store = {r.message_id: r for r in S.current_store(spark.read.parquet(f"{sf001}/processed_feed.parquet")).collect()}
    got = {r.message_id: r for r in store_jobs.degraded_rescore(spark, sf001).collect()}
    assert set(got) == {m for m, r in store.items() if r.status == "degraded"}
    for m, r in got.items():
        text = store[m].texto
        assert r.old_error == store[m].error
        if text is None or text == "":
            assert (r.sentimiento, r.error) == ("unknown", "HTTP error: 400")
        else:
            label, _ = ref.brute_force(text, lex_rows)
            assert (r.sentimiento, r.error) == (ref.SPANISH[label], None)


def reply_rules(group):
    """Outcome of one message's replies, written from the rules."""
    def order(r):
        return (r["replied_at"], r["http_status"] is not None, r["http_status"] or 0,
                r["body"] is not None, r["body"] or "")
    r = max(group, key=order)
    if r["http_status"] is None:
        return "degraded", "unknown", "Error de conexión: " + (r["transport_error"] or "")
    if r["http_status"] != 200:
        return "degraded", "unknown", f"HTTP error: {r['http_status']}"
    ok, obj = ref.parse(r["body"])
    if not ok or not isinstance(obj, dict):
        return "dead_letter", None, "Error: "
    if "sentimiento" not in obj:
        return "ok", "desconocido", None
    if not isinstance(obj["sentimiento"], str):
        return "dead_letter", None, "Error: "
    low = obj["sentimiento"].lower()
    for code, es in (("pos", "positivo"), ("neg", "negativo"), ("neu", "neutral"), ("anger", "enojo"),
                     ("joy", "alegría"), ("sadness", "tristeza"), ("fear", "miedo"), ("disgust", "desagrado"),
                     ("surprise", "sorpresa"), ("neutral", "neutral"), ("not ironic", "desconocido"),
                     ("ironic", "irónico")):
        if code in low:
            return "ok", es, None
    return "ok", "desconocido", None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_apply_matches_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    groups = {}
    for r in spark.read.parquet(f"{base}/model_replies.parquet").collect():
        groups.setdefault(r.message_id, []).append(r.asDict())
    got = {r.message_id: r for r in scoring_jobs.model_reply_apply(spark, base).collect()}
    assert set(got) == set(groups)
    for m, g in groups.items():
        status, sent, err = reply_rules(g)
        r = got[m]
        assert (r.status, r.sentimiento) == (status, sent), g
        if err == "Error: ":
            assert r.error.startswith("Error: ")
        else:
            assert r.error == err


class FakeReply:
    def __init__(self, status, body):
        self.status_code, self.text = status, body


class ScriptedSession:
    """Replays scripted endpoint replies keyed by the request text (made up for the test)."""

    SCRIPT = {
        "miedo": (200, '{"sentimiento": "fear"}'),
        "gozo": (200, '{"sentimiento": "ENJOY"}'),
        "nada": (200, "{}"),
        "nulo": (200, '{"sentimiento": null}'),
        "caido": (503, "<html><body>Service Unavailable</body></html>"),
    }

    def post(self, url, data=None, timeout=None):
        assert timeout == 5.0
        text = json.loads(data)["texto"]
        if text == "lento":
            raise TimeoutError("read timed out")
        return FakeReply(*self.SCRIPT[text])

    def close(self):
        pass


def test_remote_endpoint_fallbacks(spark, tmp_path):
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # ship the fake session to the workers
    rows = [(json.dumps({"texto": t, "timestamp": 1000, "message_id": t}), 0, i)
            for i, t in enumerate(["miedo", "gozo", "nada", "nulo", "caido", "lento"])]
    spark.createDataFrame(rows, "value string, topic_partition int, topic_offset long").write.parquet(
        str(tmp_path / "chat_topic.parquet"))
    out = {r.message_id: r for r in model_jobs.classify_remote_endpoint(spark, str(tmp_path), ScriptedSession).collect()}
    assert (out["miedo"].status, out["miedo"].sentimiento) == ("ok", "miedo")
    assert out["gozo"].sentimiento == "alegría"
    assert (out["nada"].status, out["nada"].sentimiento, out["nada"].error) == ("ok", "desconocido", None)
    assert out["nulo"].status == "dead_letter" and out["nulo"].error.startswith("Error: ")
    assert (out["caido"].status, out["caido"].sentimiento, out["caido"].error) == ("degraded", "unknown", "HTTP error: 503")
    assert out["lento"].status == "degraded" and out["lento"].error.startswith("Error de conexión: ")


def test_endpoint_session_looks_up_its_surroundings_once(monkeypatch):
    import requests
    calls, lookup = [], requests.sessions.get_environ_proxies
    monkeypatch.setattr(requests.sessions, "get_environ_proxies", lambda *a, **k: calls.append(a) or lookup(*a, **k))
    url, failed = "http://localhost:1/analyze", []  # nothing listens on this port
    with EndpointSession(url) as session, requests.Session() as plain:
        for text in ("uno", "dos", "tres"):
            with pytest.raises(requests.ConnectionError) as error:
                session.post(url, data=text, timeout=5.0)
            failed.append(str(error.value))
        assert len(calls) == 1
        with pytest.raises(requests.ConnectionError) as error:
            plain.post(url, data="uno", timeout=5.0)
    assert set(failed) == {str(error.value)}
    with EndpointSession("localhost/analyze") as session, pytest.raises(requests.exceptions.MissingSchema):
        session.post("localhost/analyze", data="uno", timeout=5.0)  # fails for each text, not for the whole task


def test_no_request_is_built_for_an_endpoint_that_is_down(monkeypatch):
    import requests
    built = []
    monkeypatch.setattr(urllib3.connection.HTTPConnection, "putrequest", lambda *a, **k: built.append(a))
    url = "http://localhost:1/analyze"  # nothing listens on this port
    with EndpointSession(url) as session, pytest.raises(requests.ConnectionError):
        session.post(url, data="uno", timeout=5.0)
    assert not built


def test_endpoint_session_sends_each_body_and_its_cookies():
    import requests
    sent = []

    class Echo(requests.adapters.HTTPAdapter):
        def send(self, request, **kwargs):
            sent.append(dict(request.headers))
            return self.build_response(request, urllib3.HTTPResponse(io.BytesIO(request.body), status=200, preload_content=False))

    url = "http://endpoint.test/analyze"
    with EndpointSession(url) as session:
        session.mount(url, Echo())
        assert session.post(url, data="uno", timeout=5.0).content == b"uno"
        session.cookies.set("node", "7")  # made up, as if a reply had set it
        assert session.post(url, data="año", timeout=5.0).content == "año".encode()
    assert [h["Content-Length"] for h in sent] == ["3", "4"]
    assert {h["Content-Type"] for h in sent} == {"application/json"}
    assert [h.get("Cookie") for h in sent] == [None, "node=7"]


def test_merge_with_a_hot_message_id(spark):
    import datetime as dt
    import random
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    # made-up processed records: one message redelivered 3000 times, plus 2000 single ones
    for i in range(3000):
        pub = t0 + dt.timedelta(seconds=rng.randrange(0, 50))
        label = rng.choice(["enojo", "miedo", "unknown"])
        rows.append((json.dumps({"message_id": "hot", "timestamp": 1772409600000 + i, "sentimiento": label}),
                     rng.randrange(3), i, pub))
    for i in range(2000):
        rows.append((json.dumps({"message_id": f"m{i}", "timestamp": 1772409600000, "sentimiento": "miedo"}),
                     0, 10_000 + i, t0))
    feed = spark.createDataFrame(rows, "value string, topic_partition int, topic_offset long, publish_time timestamp")
    best = max((r for r in rows if '"hot"' in r[0]), key=lambda r: (r[3], r[1], r[2]))
    merged = {r.message_id: r for r in S.current_store(feed.repartition(16)).collect()}
    assert len(merged) == 2001
    assert merged["hot"].sentimiento == json.loads(best[0])["sentimiento"]
    assert merged["hot"].event_time == dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=json.loads(best[0])["timestamp"] - 1772409600000)
