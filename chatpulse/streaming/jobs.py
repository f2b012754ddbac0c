"""Continuous jobs: the scoring stream, store ingestion and upserts, live metrics, dedup.

Each job is a function of a streaming DataFrame plus output folders, returning
the started ``StreamingQuery``; progress lives in ``checkpointLocation`` so a
stopped job resumes where it left off. The transforms are the same ones the
batch jobs use. Sinks that must see one scoring pass per record (the
processed topic plus a debug copy, the store plus quarantine, outcome counts)
fan out inside one ``foreachBatch``; nothing but the sinks stays on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions import labels
from chatpulse.functions import payload as P
from chatpulse.operators import enrich as E
from chatpulse.operators import feeds as FD
from chatpulse.operators import store as S
from chatpulse.operators.lexicon import Scorer
from chatpulse.operators.store_table import StoreTable
from chatpulse.sources.sinks import write_kafka_topic
from chatpulse.sources.tables import spread
from chatpulse.streaming.sinks import BATCH, read_batches, read_state, write_batch, write_state


@dataclass
class Trigger:
    """How a query advances: ``available_now`` drains what exists then stops;
    otherwise a micro-batch every ``interval`` (the job runs until stopped)."""

    available_now: bool = False
    interval: str = "10 seconds"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


#: What the jobs land, so that a topic without records yet reads as an empty table.
PROCESSED_SCHEMA = "topic_partition int, topic_offset long, value string"
OUTCOMES_SCHEMA = "status string, error_class string, n long"
STORE_SCHEMA = ("topic_partition int, topic_offset long, message_id string, texto string, autor string, autor_id string, "
                "nombre_canal string, event_time timestamp, event_date date, sentimiento string, status string, error string")
SENTIMENT_SCHEMA = "window_start timestamp, nombre_canal string, sentimiento string, n long"
ENGAGEMENT_SCHEMA = "nombre_canal string, window_start timestamp, messages long, authors_est double"
KEPT_SCHEMA = "topic_partition int, topic_offset long, message_id string"

STORE_OUT = ["topic_partition", "topic_offset", "message_id", "texto", "autor", "autor_id", "nombre_canal",
             "timestamp_ms", "event_time", "event_date", "sentimiento", "status", "error"]


def scoring_stream(records: DataFrame, scorer: Scorer, checkpoint: str, processed_path: str,
                   debug_path: str | None = None, outcomes_path: str | None = None,
                   mode: str = labels.CORRECTED, trigger: Trigger = Trigger(),
                   kafka: tuple[str, str] | None = None) -> StreamingQuery:
    """The continuous scoring job: one processed JSON record per input record, errors included.

    Each micro-batch is spread over the cluster's cores when it arrives in
    fewer splits, scored once and written to the processed sink, with each
    record's ``status`` and ``error``. The optional debug sink and running
    outcome counts are made from what was written.
    ``kafka=(bootstrap_servers, topic)`` also publishes the processed records
    to a Kafka topic (at least once; needs the Kafka connector).
    """
    def fan_out(batch: DataFrame, batch_id: int) -> None:
        scored = E.enrich(spread(batch), scorer, mode)
        write_batch(scored.select("topic_partition", "topic_offset", E.processed_value().alias("value"), "status", "error"),
                    processed_path, batch_id)
        out = read_batches(batch.sparkSession, f"{processed_path}/{BATCH}={batch_id}",
                           schema=f"{PROCESSED_SCHEMA}, status string, error string")
        rows = out.select("topic_partition", "topic_offset", "value")
        if debug_path:
            write_batch(rows, debug_path, batch_id)
        if kafka:
            write_kafka_topic(rows, *kafka)
        if outcomes_path:
            counts = out.groupBy("status", P.error_class(F.col("error")).alias("error_class")).agg(
                F.count(F.lit(1)).alias("n"))
            write_batch(counts, outcomes_path, batch_id)

    writer = records.writeStream.foreachBatch(fan_out).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def topic_to_store_stream(records: DataFrame, scorer: Scorer, checkpoint: str, store_path: str,
                          quarantine_path: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Score the input topic and land typed rows by UTC event date; dead letters to quarantine."""
    def route(batch: DataFrame, batch_id: int) -> None:
        scored = E.enrich(spread(batch), scorer).withColumn("event_date", F.to_date("event_time"))
        write_batch(scored.where(F.col("status") != E.DEAD_LETTER).select(*STORE_OUT), store_path, batch_id, ["event_date"])
        dead = E.validated(batch).where(F.col("status") == E.DEAD_LETTER)  # known without scoring
        write_batch(dead.select("topic_partition", "topic_offset", P.dead_letter_error(F.col("value")).alias("error"), "value"),
                    quarantine_path, batch_id)

    writer = records.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def store_ingest_stream(feed: DataFrame, checkpoint: str, store_path: str, quarantine_path: str,
                        trigger: Trigger = Trigger()) -> StreamingQuery:
    """Load processed records into the date-partitioned store; everything else to quarantine.

    Store rows keep their topic position (redeliveries and late rows are kept;
    merging by message id is a separate step), so a replayed batch rewrites
    the same rows and a restart adds nothing.
    """
    parsed = S.parsed_feed(feed)
    fields = S.store_fields(S.STORE_COLUMNS)
    quarantine_error = F.when(F.col("payload").isNull(), F.lit(P.ERR_INVALID_JSON)).when(
        F.col("kind") == "{", P.as_text(P.field(F.col("payload"), "error")))
    out = parsed.select("topic_partition", "topic_offset", "publish_time", "value", "is_store",
                        *[F.when(F.col("is_store"), e).alias(c) for c, e in fields.items()],
                        F.when(~F.col("is_store"), quarantine_error).alias("quarantine_error"))

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("is_store").select(*S.INGEST_COLUMNS, "publish_time"), store_path, batch_id, ["event_date"])
        write_batch(batch.where(~F.col("is_store")).select(
            "topic_partition", "topic_offset", "publish_time", F.col("quarantine_error").alias("error"),
            F.col("value").alias("mensaje_original")), quarantine_path, batch_id)

    w = out.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def live_sentiment_timeline(feed: DataFrame, checkpoint: str, path: str, delay: str = "10 minutes",
                            window: str = "1 hour", trigger: Trigger = Trigger()) -> StreamingQuery:
    """Hourly label counts per channel on the processed stream, updated as windows change.

    Records later than the watermark are dropped from these counts only; the
    store ingestion keeps them.
    """
    rows = S.ingest_rows(feed, ["nombre_canal", "event_time", "sentimiento"])
    # group by the window struct itself: it carries the watermark, so state for
    # closed windows is dropped and rows behind the watermark are not counted
    counts = (rows.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", window).alias("w"), "nombre_canal", "sentimiento")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "nombre_canal", "sentimiento", "n"))
    w = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: write_batch(b, path, i)))
    return trigger.apply(w).start()


def live_engagement_timeline(feed: DataFrame, checkpoint: str, path: str, delay: str = "10 minutes",
                             window: str = "1 hour", trigger: Trigger = Trigger()) -> StreamingQuery:
    """Hourly messages and approximate distinct authors per channel on the processed stream."""
    rows = S.ingest_rows(feed, ["nombre_canal", "autor_id", "event_time"])
    counts = (rows.withWatermark("event_time", delay)
              .groupBy("nombre_canal", F.window("event_time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.approx_count_distinct("autor_id", 0.01).cast("double").alias("authors_est"))
              .select("nombre_canal", F.col("w.start").alias("window_start"), "messages", "authors_est"))
    w = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: write_batch(b, path, i)))
    return trigger.apply(w).start()


def store_upsert_stream(feed: DataFrame, checkpoint: str, table: StoreTable, quarantine_path: str,
                        trigger: Trigger = Trigger()) -> StreamingQuery:
    """Merge the processed stream into the store table by message id, batch by batch.

    A batch replayed after a restart changes nothing, and the table does not
    depend on how records fall into batches.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(S.ingest_rows(batch, keep=S.PUBLISH_ORDER))
        write_batch(S.quarantine_rows(batch), quarantine_path, batch_id)

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


# --- deduplication -------------------------------------------------------------

DEDUP_DELAY = 3_600_000_000  # microseconds


def dedup_candidates(records: DataFrame) -> DataFrame:
    """Records that take part in deduplication: JSON objects with a string message_id and a coercible timestamp."""
    v = F.col("payload")
    return (P.with_parsed(records).where(F.col("kind") == "{")
            .select("topic_partition", "topic_offset", "publish_time", P.string_field(v, "message_id").alias("message_id"),
                    P.coerce_long(P.field(v, "timestamp")).alias("event_us"))
            .where("message_id IS NOT NULL AND event_us IS NOT NULL"))


def dedup_stream(records: DataFrame, checkpoint: str, path: str, trigger: Trigger = Trigger(),
                 delay_us: int = DEDUP_DELAY) -> StreamingQuery:
    """Drop redelivered copies by message id within an event-time watermark; kept records go to ``path/kept``.

    Of each micro-batch, the first-published record of every message that is
    still inside the watermark is a candidate, unless its message id is among
    those kept before. ``path/state`` holds these ids, each until the watermark
    passes its event time by the delay. A repeated batch gives the same rows.
    """
    def keep_first(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the row without an id is the clock: the greatest event time so far
        state = read_state(spark, f"{path}/state", batch_id, "message_id string, event_us long")
        clock = state.where("message_id IS NULL").agg(F.max("event_us")).first()[0]
        rows = dedup_candidates(batch)
        latest = rows.agg(F.max("event_us")).first()[0]
        inside = rows if clock is None else rows.where(F.col("event_us") >= max(clock - delay_us, -(1 << 63)))
        order = F.struct("publish_time", "topic_partition", "topic_offset", "event_us")
        first = inside.groupBy("message_id").agg(F.min(order).alias("r")).join(state, "message_id", "left_anti")
        write_batch(first.select("r.topic_partition", "r.topic_offset", "message_id", "r.event_us"), f"{path}/kept", batch_id)
        kept = read_batches(spark, f"{path}/kept/{BATCH}={batch_id}", schema=f"{KEPT_SCHEMA}, event_us long")
        clock = max((t for t in (clock, latest) if t is not None), default=None)
        known = state.where("message_id IS NOT NULL").unionByName(kept.select("message_id", "event_us"))
        if clock is not None:
            known = known.where(F.col("event_us") >= max(clock - 2 * delay_us, -(1 << 63)))
        now = spark.createDataFrame([(None, clock)], "message_id string, event_us long")
        write_state(known.unionByName(now), f"{path}/state", batch_id)

    writer = records.writeStream.foreachBatch(keep_first).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def dedup_any_copy(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Deduplicate with Spark's own keyed state, which keeps an arbitrary copy within a micro-batch."""
    cand = dedup_candidates(records).withColumn("event_time", F.timestamp_micros("event_us"))
    return (cand.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["message_id"])
            .select("topic_partition", "topic_offset", "message_id"))


def publish_stream(raw: DataFrame, checkpoint: str, path: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Producer job: flatten landed raw chat items to six-field messages and write them as
    UTF-8 JSON text lines to a topic folder (exactly once through the file sink's log)."""
    values = FD.message_json(FD.normalize_messages(raw))
    w = (values.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()
