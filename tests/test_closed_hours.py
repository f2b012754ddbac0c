from collections import Counter

from pyspark.sql import functions as F

from chatpulse.operators import store as S
from chatpulse.plans import stream_jobs
from chatpulse.plans.stream_jobs import CAUGHT_UP
from chatpulse.sources.streams import topic_file_stream
from chatpulse.sources.tables import read_topic
from chatpulse.streaming.closing import LATE_SCHEMA, closed_hours_stream
from chatpulse.streaming.jobs import SENTIMENT_SCHEMA
from chatpulse.streaming.sinks import read_batches


def _hourly(rows):
    return rows.select("nombre_canal", F.date_trunc("hour", "event_time"), "sentimiento").collect()


def test_each_hour_is_published_once_across_restarts(spark, sf001, tmp_path):
    feed = read_topic(spark, sf001, "processed_feed").orderBy("publish_time", "topic_partition", "topic_offset").toPandas()
    out, parts, hours = str(tmp_path / "out"), 6, []
    for part in range(parts):
        piece = feed.iloc[part * len(feed) // parts:(part + 1) * len(feed) // parts]
        spark.createDataFrame(piece, topic_file_stream(spark, sf001, "processed_feed").schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/processed_feed.parquet")
        stream = topic_file_stream(spark, str(tmp_path), "processed_feed")
        closed_hours_stream(stream, f"{tmp_path}/progress", out, trigger=CAUGHT_UP).awaitTermination()
        closed = {tuple(r) for r in read_batches(spark, f"{out}/closed", schema=SENTIMENT_SCHEMA).collect()}
        assert not hours or hours[-1] < closed  # published rows stay as they are
        hours.append(closed)
    late = Counter(tuple(r) for r in _hourly(read_batches(spark, f"{out}/late", schema=LATE_SCHEMA)))
    got = Counter({(channel, hour, label): n for hour, channel, label, n in hours[-1]})
    assert len(got) == len(hours[-1]) and late
    rows = S.ingest_rows(read_topic(spark, sf001, "processed_feed"))
    end = {hour for _, hour, _ in got}
    assert got + late == Counter(r for r in map(tuple, _hourly(rows)) if r[1] in end)


def test_closed_hours_of_a_whole_topic(spark, odd):
    rows = S.ingest_rows(read_topic(spark, odd, "processed_feed"))
    latest = rows.agg(F.max("event_time")).first()[0]
    closed = rows.where(F.date_trunc("hour", "event_time") + F.expr("INTERVAL 70 MINUTES") <= F.lit(latest))
    got = {(r.nombre_canal, r.window_start, r.sentimiento): r.n for r in stream_jobs.closed_hour_sentiment(spark, odd).collect()}
    assert got == Counter(map(tuple, _hourly(closed))) and got
