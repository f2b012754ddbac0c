import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatpulse.operators import enrich as E
from chatpulse.operators import store as S
from chatpulse.operators.lexicon import Scorer
from chatpulse.plans import store_jobs, stream_jobs, topic_jobs
from chatpulse.sources.streams import topic_file_stream
from chatpulse.sources.tables import read_topic
from chatpulse.streaming import jobs as J
from chatpulse.streaming.sinks import read_batches, write_batch

import topic_rules as ref

DONE = J.Trigger(available_now=True)


def _parsed(rows):
    return {(r.topic_partition, r.topic_offset): json.loads(r.value) for r in rows}


def test_stream_equals_batch(spark, sf001):
    streamed = _parsed(stream_jobs.chat_stream_enrich(spark, sf001).collect())
    batch = E.enrich(read_topic(spark, sf001), Scorer(spark.read.parquet(f"{sf001}/lexicon.parquet")))
    expected = _parsed(batch.select("topic_partition", "topic_offset", E.processed_value().alias("value")).collect())
    assert streamed == expected


def test_literal_mode_loses_polarity(spark, sf001):
    literal = stream_jobs.chat_stream_enrich(spark, sf001, mode="literal")
    labels = {json.loads(r.value).get("sentimiento") for r in literal.collect()}
    assert "desconocido" in labels and not labels & {"positivo", "negativo"}


def test_restart_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/chat_topic.parquet")
    half = table.num_rows // 2
    src = tmp_path / "landing"
    topic = src / "chat_topic.parquet"
    topic.mkdir(parents=True)
    pq.write_table(table.slice(0, half), topic / "part1.parquet")
    lexicon = Scorer(spark.read.parquet(f"{sf001}/lexicon.parquet"))
    out, ckpt = str(tmp_path / "processed"), str(tmp_path / "ckpt")
    J.scoring_stream(topic_file_stream(spark, str(src)), lexicon, ckpt, out, trigger=DONE).awaitTermination()
    first = read_batches(spark, out).count()
    assert first == half
    # restart on the same checkpoint with nothing new: no output added
    J.scoring_stream(topic_file_stream(spark, str(src)), lexicon, ckpt, out, trigger=DONE).awaitTermination()
    assert read_batches(spark, out).count() == half
    pq.write_table(table.slice(half), topic / "part2.parquet")
    J.scoring_stream(topic_file_stream(spark, str(src)), lexicon, ckpt, out, trigger=DONE).awaitTermination()
    rows = read_batches(spark, out).select("topic_partition", "topic_offset").collect()
    assert len(rows) == table.num_rows == len(set(rows))


def test_replayed_batch_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "2026-03-02"), (2, "b", "2026-03-03")], "k int, v string, d string")
    path = str(tmp_path / "sink")
    write_batch(df, path, 7, ["d"])
    write_batch(df.where("k = 1"), path, 8, ["d"])
    write_batch(df, path, 7, ["d"])  # replay of batch 7
    assert sorted(tuple(r) for r in read_batches(spark, path).select("k", "v").collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_store_streams_match_batch(spark, sf001):
    upserted = {tuple(r) for r in stream_jobs.stream_store_upsert(spark, sf001).collect()}
    batch = {tuple(r) for r in store_jobs.processed_store_upsert(spark, sf001).collect()}
    assert upserted == batch
    ingested = stream_jobs.processed_store_ingest(spark, sf001)
    expected = S.ingest_rows(spark.read.parquet(f"{sf001}/processed_feed.parquet"))
    assert {tuple(r) for r in ingested.collect()} == {tuple(r) for r in expected.select(*S.INGEST_COLUMNS).collect()}


def test_topic_to_store_matches_batch(spark, sf001):
    streamed = stream_jobs.topic_to_store_stream(spark, sf001)
    batch = (topic_jobs.chat_batch_enrich(spark, sf001).where("status != 'dead_letter'")
             .withColumn("event_date", F.to_date("event_time")).select(*J.STORE_OUT))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_live_outcomes_equal_batch_counts(spark, sf001):
    live = {(r.status, r.error_class): r.n for r in stream_jobs.live_processing_outcomes(spark, sf001).collect()}
    batch = topic_jobs.chat_batch_enrich(spark, sf001)
    from chatpulse.functions.payload import error_class
    counts = {(r.status, r.ec): r.n for r in batch.groupBy("status", error_class(F.col("error")).alias("ec"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert live == counts
    assert sum(live.values()) == spark.read.parquet(f"{sf001}/chat_topic.parquet").count()


def test_live_timelines_within_bounds(spark, sf001):
    rows = S.ingest_rows(spark.read.parquet(f"{sf001}/processed_feed.parquet"),
                         ["nombre_canal", "autor_id", "event_time", "sentimiento"])
    total = {(r.nombre_canal, r.w, r.sentimiento): r.n for r in rows.groupBy(
        "nombre_canal", F.date_trunc("hour", "event_time").alias("w"), "sentimiento").count().withColumnRenamed(
        "count", "n").collect()}
    live = {(r.nombre_canal, r.window_start, r.sentimiento): r.n
            for r in stream_jobs.live_sentiment_timeline(spark, sf001).collect()}
    # one batch holds all: no record is behind the watermark yet
    assert live == total
    eng = stream_jobs.live_engagement_timeline(spark, sf001).collect()
    authors = {(r.nombre_canal, r.w): r.a for r in rows.groupBy(
        "nombre_canal", F.date_trunc("hour", "event_time").alias("w")).agg(F.countDistinct("autor_id").alias("a")).collect()}
    messages = {(r.nombre_canal, r.w): r.n for r in rows.groupBy(
        "nombre_canal", F.date_trunc("hour", "event_time").alias("w")).agg(F.count("*").alias("n")).collect()}
    assert {(r.nombre_canal, r.window_start): r.messages for r in eng} == messages
    for r in eng:
        exact = authors[(r.nombre_canal, r.window_start)]
        assert abs(r.authors_est - exact) <= 0.05 * exact + 1


def test_dedup_keeps_first_published(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/chat_topic.parquet").collect()]
    first = {}
    for r in sorted(rows, key=lambda r: (r["publish_time"], r["topic_partition"], r["topic_offset"])):
        ok, obj = ref.parse(r["value"])
        if ok and isinstance(obj, dict) and isinstance(obj.get("message_id"), str) and "timestamp" in obj \
                and ref.coerce(obj["timestamp"]) is not None:
            first.setdefault(obj["message_id"], (r["topic_partition"], r["topic_offset"]))
    kept = stream_jobs.stream_dedup_messages(spark, sf001).collect()
    assert len({r.message_id for r in kept}) == len(kept)
    assert {r.message_id: (r.topic_partition, r.topic_offset) for r in kept} == first


def test_live_timeline_drops_only_late_rows(spark, tmp_path):
    # processed records made up for the test: three on time, then one two hours late
    def rec(i, minute, label):
        return json.dumps({"texto": "x", "message_id": f"m{i}", "nombre_canal": "c",
                           "timestamp": 1772409600000 + minute * 60_000, "sentimiento": label})
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 0, 0)
    first = [(rec(0, 0, "enojo"), 0, 0, t0), (rec(1, 5, "enojo"), 0, 1, t0), (rec(2, 300, "miedo"), 0, 2, t0)]
    late = [(rec(3, 10, "enojo"), 0, 3, t0 + dt.timedelta(hours=6))]
    land = tmp_path / "landing"
    schema = "value string, topic_partition int, topic_offset long, publish_time timestamp"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(land / "b1"))
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(str(land / "b2"))
    import glob
    import shutil
    src = tmp_path / "topic"
    feed_folder = src / "processed_feed.parquet"
    feed_folder.mkdir(parents=True)
    shutil.copy(glob.glob(str(land / "b1" / "*.parquet"))[0], feed_folder / "1.parquet")
    feed = topic_file_stream(spark, str(src), "processed_feed", max_files_per_trigger=1)
    counts, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    J.live_sentiment_timeline(feed, ckpt, counts, trigger=DONE).awaitTermination()
    shutil.copy(glob.glob(str(land / "b2" / "*.parquet"))[0], feed_folder / "2.parquet")
    J.live_sentiment_timeline(topic_file_stream(spark, str(src), "processed_feed", max_files_per_trigger=1),
                              ckpt, counts, trigger=DONE).awaitTermination()
    from chatpulse.streaming.sinks import latest_per_key
    live = {(r.window_start.hour, r.sentimiento): r.n
            for r in latest_per_key(spark, counts, ["nombre_canal", "window_start", "sentimiento"]).collect()}
    assert live == {(0, "enojo"): 2, (5, "miedo"): 1}          # the late record is not counted
    store = str(tmp_path / "store")
    J.store_ingest_stream(topic_file_stream(spark, str(src), "processed_feed"), str(tmp_path / "ck2"), store,
                          str(tmp_path / "q"), trigger=DONE).awaitTermination()
    assert read_batches(spark, store).count() == 4                 # the store keeps it


def test_stream_envelope_keeps_keys(spark, tmp_path, joy_lexicon):
    # input records made up for the test
    values = ['{"texto":"hola","timestamp":1999,"x":[1,{"y":null}],"error":"e","sentimiento":"s"}',
              '{"texto":"a","texto":"hola","timestamp":-1500,"autor":null}',
              '{"texto":"","timestamp":2000,"error":"old"}', '{"texto":"hola"}', "nope"]
    import datetime as dt
    rows = [(v, 1, i, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "value string, topic_partition int, topic_offset long, publish_time timestamp") \
        .coalesce(1).write.parquet(str(tmp_path / "land"))
    import glob
    import shutil
    src = tmp_path / "topic"
    src.mkdir()
    shutil.copy(glob.glob(str(tmp_path / "land" / "*.parquet"))[0], src / "chat_topic.parquet")
    out = str(tmp_path / "processed")
    J.scoring_stream(topic_file_stream(spark, str(src)), Scorer(joy_lexicon), str(tmp_path / "ck"), out,
                     trigger=DONE).awaitTermination()
    got = {r.topic_offset: json.loads(r.value) for r in read_batches(spark, out).collect()}
    assert got[0] == {"texto": "hola", "timestamp": 1, "x": [1, {"y": None}], "error": "e", "sentimiento": "alegría"}
    assert got[1] == {"texto": "hola", "timestamp": -2, "autor": None, "sentimiento": "alegría"}
    assert got[2] == {"texto": "", "timestamp": 2, "error": "HTTP error: 400", "sentimiento": "unknown"}
    assert got[3] == {"error": "Error: 'timestamp'", "mensaje_original": '{"texto":"hola"}'}
    assert got[4] == {"error": "Formato JSON inválido", "mensaje_original": "nope"}


def test_fast_dedup_never_repeats_a_message(spark, sf001, tmp_path):
    out = str(tmp_path / "kept")
    (J.dedup_any_copy(topic_file_stream(spark, sf001)).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())
    fast = spark.read.parquet(out).collect()
    exact = stream_jobs.stream_dedup_messages(spark, sf001).collect()
    assert len({r.message_id for r in fast}) == len(fast)
    assert {r.message_id for r in fast} == {r.message_id for r in exact}


@pytest.fixture(scope="module")
def parted(spark, sf001, tmp_path_factory):
    """The tables of ``sf001``, the topics as folders of several part files, beside one whose name starts alike."""
    folder = tmp_path_factory.mktemp("parted")
    for name in ("chat_topic", "chat_raw", "processed_feed"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    for name in ("lexicon", "channels"):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    spark.range(3).write.parquet(f"{folder}/chat_topic_old.parquet")
    return str(folder)


def _topic(spark, path, rows):
    """Made-up input records: (message id, timestamp in microseconds, seconds at which it was published)."""
    start = dt.datetime(2026, 3, 2)
    values = [(json.dumps({"texto": "hola", "message_id": m, "timestamp": t, "nombre_canal": "c"}), 0, int(s),
               start + dt.timedelta(seconds=s)) for m, t, s in rows]
    spark.createDataFrame(values, "value string, topic_partition int, topic_offset long, publish_time timestamp") \
        .coalesce(1).write.mode("append").parquet(path)


def test_dedup_over_batches_and_a_restart(spark, tmp_path):
    hour, base = 3_600_000_000, 1_772_409_600_000_000
    path, out, ckpt = str(tmp_path / "chat_topic.parquet"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [
        [("a", base, 2), ("a", base, 1), ("b", base + hour // 2, 3)],   # the first published copy of a stays
        [("a", base, 11), ("c", base + hour, 12), ("b", base + hour, 13)],
        [("d", base - hour, 21), ("e", base + 3 * hour + 1, 22)],           # d is behind the watermark
        [("c", base + 3 * hour, 31), ("f", base + 2 * hour + 1, 32)],       # c is no longer remembered
    ]
    for rows in batches:  # each run resumes on the checkpoint
        _topic(spark, path, rows)
        J.dedup_stream(topic_file_stream(spark, str(tmp_path)), ckpt, out, trigger=DONE).awaitTermination()
    kept = {(r.message_id, r.topic_offset) for r in read_batches(spark, f"{out}/kept").collect()}
    assert kept == {("a", 1), ("b", 3), ("c", 12), ("e", 22), ("c", 31), ("f", 32)}
    last = read_batches(spark, f"{out}/state", keep_batch=True).where("batch_id = 1 AND message_id IS NOT NULL")  # in the place of the second
    assert {r.message_id for r in last.collect()} == {"c", "e", "f"}


EXTREMES = [-2 ** 63, -2 ** 63 + 1, 2 ** 63 - 1, 10 ** 16, 0]  # 10**16 is in 2286
