import datetime as dt
import json
import os
from collections import Counter

import pytest
from chatpulse.plans import delivery_jobs

SCHEMA = "value string, topic_partition int, topic_offset long, publish_time timestamp"
START = dt.datetime(2026, 3, 10)


def _records(spark, values):
    """Made-up topic records: (value, second of publishing)."""
    return spark.createDataFrame([(v, 0, i, START + dt.timedelta(seconds=s)) for i, (v, s) in enumerate(values)], SCHEMA)


INPUTS = [('{"texto":"a","timestamp":1999,"x":{"b":1,"a":[2]}}', 0), ('{"timestamp": 1000, "x":{"a":[2],"b":1}, "texto":"\\u0061"}', 10),
          ("junk", 1), (None, 2), ('{"texto":"b","timestamp":5000}', 3), ('{"texto":"c","timestamp":5000,"error":"e"}', 4),
          ('{"texto":"no time"}', 5), ('{"texto":"gone","timestamp":1}', 6)]
OUTPUTS = [('{"timestamp":1,"sentimiento":"enojo","texto":"a","x":{"b":1,"a":[2]}}', 12),
           ('{"error":"Formato JSON inválido","mensaje_original":"junk"}', 5), ('{"error":"e","mensaje_original":null}', 5),
           ('{"texto":"b","timestamp":5,"sentimiento":"unknown","error":"HTTP error: 500"}', 4),
           ('{"texto":"b","timestamp":5,"sentimiento":"miedo"}', 9), ('{"sentimiento":"x","timestamp":5,"texto":"c"}', 4),
           ('{"error":"Error: \'timestamp\'","mensaje_original":"{\\"texto\\":\\"no time\\"}"}', 7), ("[1]", 8)]


def test_repair_leaves_no_gap(spark, sf001, tmp_path):
    audit = delivery_jobs.processed_reconciliation(spark, sf001).toPandas()
    short = audit[audit.delivery == "missing"].groupby(["inputs", "outputs"]).size()
    folder = str(tmp_path / "appended")
    repaired = delivery_jobs.processed_gap_repair(spark, sf001, folder)
    # of each content with i inputs and o outputs, i - o of its i records are repaired
    assert repaired.count() == sum(n * (i - o) // i for (i, o), n in short.items())
    assert all(json.loads(r.value) for r in repaired.limit(50).collect())
    assert delivery_jobs.processed_gap_repair(spark, sf001, folder).count() == 0


def test_lag_covers_every_hour(spark, sf001):
    rows = delivery_jobs.scoring_lag_timeline(spark, sf001).collect()
    topic = spark.read.parquet(f"{sf001}/chat_topic.parquet").select("publish_time").collect()
    assert {r.hour: r.records for r in rows} == Counter(t[0].replace(minute=0, second=0, microsecond=0) for t in topic)
    assert all((r.p50_delay_us is None) == (r.timed == 0) for r in rows)
    assert all(0 <= r.p50_delay_us <= r.p95_delay_us for r in rows if r.timed)


def test_replies_label_only_scored_records(spark, sf001, tmp_path):
    from chatpulse.plans import topic_jobs
    got = {(r.topic_partition, r.topic_offset): r for r in delivery_jobs.topic_reply_enrich(spark, sf001).collect()}
    batch = {(r.topic_partition, r.topic_offset): r for r in topic_jobs.chat_batch_enrich(spark, sf001).collect()}
    assert got.keys() == batch.keys()
    for key, row in batch.items():
        assert (got[key].status, got[key].message_id) == (row.status, row.message_id)
        assert (got[key].scorer is None) == (row.status != "ok")
        if got[key].scorer != "endpoint":
            assert got[key].sentimiento == row.sentimiento
    for name in ("chat_topic", "lexicon"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf001}/model_replies.parquet").limit(0).write.parquet(f"{tmp_path}/model_replies.parquet")
    assert {r.scorer for r in delivery_jobs.topic_reply_enrich(spark, str(tmp_path)).collect()} == {None, "lexicon"}


def test_student_beats_guessing(spark, sf001):
    rows = delivery_jobs.endpoint_student_eval(spark, sf001).toPandas()
    assert (rows.gold == rows.predicted).mean() > rows.gold.value_counts(normalize=True).iloc[0] + 0.2
    assert rows.groupby("texto").predicted.nunique().max() == 1


def test_term_candidates_add_up(spark, sf001):
    rows = delivery_jobs.lexicon_term_candidates(spark, sf001).toPandas()
    per_token = rows.groupby("token").agg(n=("n", "sum"), total=("total", "first"), share=("share", "sum"))
    assert (per_token.n == per_token.total).all() and per_token.share.to_numpy() == pytest.approx(1)
    listed = {r.term.strip().lower() for r in spark.read.parquet(f"{sf001}/lexicon.parquet").collect()}
    assert len(rows) and not listed & set(rows.token)
