import os

import pytest

from chatpulse.plans import topic_jobs

import topic_rules as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    values = {(r.topic_partition, r.topic_offset): r.value
              for r in spark.read.parquet(f"{base}/chat_topic.parquet").collect()}
    lex_rows = [tuple(r) for r in spark.read.parquet(f"{base}/lexicon.parquet")
                .select("term", "task", "label", "weight", "rank").collect()]
    return base, values, lex_rows


def test_payload_validate_matches_rules(spark, topic):
    base, values, _ = topic
    got = {(r.topic_partition, r.topic_offset): (r.check, r.timestamp_ms)
           for r in topic_jobs.topic_payload_validate(spark, base).collect()}
    assert len(got) == len(values)
    for key, value in values.items():
        c, ts, _ = ref.check(value)
        assert got[key] == (c, None if ts is None else ts // 1000), value


def test_batch_enrich_matches_rules(spark, topic):
    base, values, lex_rows = topic
    rows = topic_jobs.chat_batch_enrich(spark, base).collect()
    assert len(rows) == len(values)
    for r in rows:
        value = values[(r.topic_partition, r.topic_offset)]
        status, sent, err, ms, mid, chan = ref.outcome(value, lex_rows)
        assert (r.status, r.sentimiento, r.timestamp_ms, r.message_id, r.nombre_canal) == (status, sent, ms, mid, chan), value
        if err == "Error: ":
            assert r.error.startswith("Error: "), value
        else:
            assert r.error == err, value
        assert r.mensaje_original == (value if status == "dead_letter" else None)


def test_daily_sentiment_counts_each_message_once(spark, topic):
    base, values, lex_rows = topic
    first = {}
    for (p, o), value in sorted(values.items()):
        status, sent, _e, ms, mid, chan = ref.outcome(value, lex_rows)
        if status != "dead_letter" and mid is not None and mid not in first:
            first[mid] = (ms, chan, sent)
    import datetime as dt
    expected = {}
    for ms, chan, sent in first.values():
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        expected[(day, chan, sent)] = expected.get((day, chan, sent), 0) + 1
    got = {(r.event_date, r.nombre_canal, r.sentimiento): r.n
           for r in topic_jobs.topic_daily_sentiment(spark, base).collect()}
    assert got == expected
