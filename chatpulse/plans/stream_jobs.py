"""Named continuous jobs, run over the landed topics until caught up.

Each function starts its streaming query with an ``availableNow`` trigger on a
fresh checkpoint under the session's checkpoint folder, waits until the query
has drained its input, and returns what the job landed. Run with a processing
-time trigger (see :mod:`chatpulse.streaming.jobs`) the same code serves live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.operators import store as S
from chatpulse.operators.store_table import store_table
from chatpulse.plans.common import scorer, start
from chatpulse.session import run_folder
from chatpulse.sources.streams import topic_file_stream
from chatpulse.streaming import jobs as J
from chatpulse.streaming.closing import closed_hours_stream
from chatpulse.streaming.sessions import SESSION_SCHEMA, author_sessions_stream
from chatpulse.streaming.sinks import latest_per_key, read_batches

CAUGHT_UP = J.Trigger(available_now=True)


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def chat_stream_enrich(spark: SparkSession, base: str, mode: str = labels.CORRECTED) -> DataFrame:
    """The continuous scoring job: one processed JSON record per input record, to the
    processed sink and a debug sink from a single scoring pass."""
    start(spark)
    run = run_folder(spark, "chat_stream_enrich")
    q = J.scoring_stream(topic_file_stream(spark, base), scorer(spark, base), f"{run}/_checkpoint",
                         f"{run}/processed", f"{run}/debug", mode=mode, trigger=CAUGHT_UP)
    drain(q)
    return read_batches(spark, f"{run}/processed", schema=J.PROCESSED_SCHEMA).select("topic_partition", "topic_offset", "value")


def live_processing_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Running outcome counts of the scoring stream, observed from the same scoring pass."""
    start(spark)
    run = run_folder(spark, "live_processing_outcomes")
    q = J.scoring_stream(topic_file_stream(spark, base), scorer(spark, base), f"{run}/_checkpoint",
                         f"{run}/processed", outcomes_path=f"{run}/outcomes", trigger=CAUGHT_UP)
    drain(q)
    counts = read_batches(spark, f"{run}/outcomes", schema=J.OUTCOMES_SCHEMA)
    return counts.groupBy("status", "error_class").agg(F.sum("n").cast("long").alias("n"))


def topic_to_store_stream(spark: SparkSession, base: str) -> DataFrame:
    """Input topic straight to the date-partitioned store; dead letters to quarantine."""
    start(spark)
    run = run_folder(spark, "topic_to_store_stream")
    q = J.topic_to_store_stream(topic_file_stream(spark, base), scorer(spark, base), f"{run}/_checkpoint",
                                f"{run}/store", f"{run}/quarantine", trigger=CAUGHT_UP)
    drain(q)
    return read_batches(spark, f"{run}/store", schema=f"{J.STORE_SCHEMA}, timestamp_ms long").select(*J.STORE_OUT)


def processed_store_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuously load the processed topic into the store by event date; the rest to quarantine."""
    start(spark)
    run = run_folder(spark, "processed_store_ingest")
    q = J.store_ingest_stream(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint",
                              f"{run}/store", f"{run}/quarantine", trigger=CAUGHT_UP)
    drain(q)
    return read_batches(spark, f"{run}/store", schema=J.STORE_SCHEMA).select(*S.INGEST_COLUMNS)


def stream_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the processed stream into the store by message id, batch by batch."""
    start(spark)
    run = run_folder(spark, "stream_store_upsert")
    table = store_table(spark, "stream_store_upsert")
    q = J.store_upsert_stream(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint", table,
                              f"{run}/quarantine", trigger=CAUGHT_UP)
    drain(q)
    return table.read().select(*S.STORE_COLUMNS)


def live_sentiment_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Hourly label counts per channel kept current on the processed stream (10-minute watermark)."""
    start(spark)
    run = run_folder(spark, "live_sentiment_timeline")
    q = J.live_sentiment_timeline(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint",
                                  f"{run}/counts", trigger=CAUGHT_UP)
    drain(q)
    return latest_per_key(spark, f"{run}/counts", ["nombre_canal", "window_start", "sentimiento"], J.SENTIMENT_SCHEMA)


def closed_hour_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Label counts per channel of each hour that has closed, written once and for good."""
    run = run_folder(start(spark), "closed_hour_sentiment")
    drain(closed_hours_stream(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint", run, trigger=CAUGHT_UP))
    return read_batches(spark, f"{run}/closed", schema=J.SENTIMENT_SCHEMA).select("nombre_canal", "window_start", "sentimiento", "n")


def live_author_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each author's chat sessions that are surely over, reported once."""
    run = run_folder(start(spark), "live_author_sessions")
    drain(author_sessions_stream(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint", run, trigger=CAUGHT_UP))
    return read_batches(spark, f"{run}/sessions", schema=SESSION_SCHEMA)


def live_engagement_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Hourly messages and approximate active authors per channel on the processed stream."""
    start(spark)
    run = run_folder(spark, "live_engagement_timeline")
    q = J.live_engagement_timeline(topic_file_stream(spark, base, "processed_feed"), f"{run}/_checkpoint",
                                   f"{run}/counts", trigger=CAUGHT_UP)
    drain(q)
    return latest_per_key(spark, f"{run}/counts", ["nombre_canal", "window_start"], J.ENGAGEMENT_SCHEMA)


def stream_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    """Input-topic records kept after dropping redelivered copies within a one-hour watermark."""
    start(spark)
    run = run_folder(spark, "stream_dedup_messages")
    drain(J.dedup_stream(topic_file_stream(spark, base), f"{run}/_checkpoint", run, trigger=CAUGHT_UP))
    return read_batches(spark, f"{run}/kept", schema=J.KEPT_SCHEMA)
