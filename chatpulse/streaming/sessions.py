"""Chat sessions of each author, reported once, when they are surely over.

The clock is the greatest event time published so far. A session is over when the clock is
more than the gap and the allowed lateness past its last record: no record that is still on
time can join it then. Records of open sessions wait in a state that each micro-batch reads
and replaces, and leave it when their session is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators import store as S
from chatpulse.streaming.jobs import Trigger
from chatpulse.streaming.sinks import read_state, write_batch, write_state

GAP = 30 * 60_000_000  # microseconds
LATENESS = 60 * 60_000_000
SESSION_SCHEMA = "autor_id string, session_start timestamp, session_end timestamp, messages long"
_OPEN_SCHEMA = "autor_id string, message_id string, event_us long"


def with_sessions(records: DataFrame, gap: int = GAP) -> DataFrame:
    """``records`` (autor_id, event_us) with the first and last time of their session.

    Records of one slot as long as the gap always share a session. Only slots are put in order
    for each author, so a prolific one's records stay spread.
    """
    slot = F.expr(f"event_us DIV {gap} - IF(event_us % {gap} < 0, 1, 0)")
    rows = records.withColumn("slot", slot)
    slots = rows.groupBy("autor_id", "slot").agg(F.min("event_us").alias("first"), F.max("event_us").alias("last"))
    by_time = Window.partitionBy("autor_id").orderBy("slot")
    # no slot before, or a silence beyond the range of 64 bits, starts a session too
    follows = F.coalesce(F.try_subtract("first", F.lag("last").over(by_time)) <= gap, F.lit(False))
    begun = slots.withColumn("follows", follows).withColumn("start_us", F.max(F.when(~F.col("follows"), F.col("first"))).over(by_time))
    spans = begun.withColumn("end_us", F.max("last").over(Window.partitionBy("autor_id", "start_us")))
    return rows.join(spans.select("autor_id", "slot", "start_us", "end_us"), ["autor_id", "slot"]).drop("slot")


def author_sessions_stream(feed: DataFrame, checkpoint: str, path: str, gap: int = GAP, lateness: int = LATENESS,
                           trigger: Trigger = Trigger()) -> StreamingQuery:
    """Follow the processed stream; sessions that are over go to ``path/sessions``, open ones' records to ``path/open``.

    Messages are counted once each. Records without author or message id only move the clock.
    Records that are later than ``lateness`` when their micro-batch starts are left out.
    """
    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the row without an author is the clock
        before = read_state(spark, f"{path}/open", batch_id, _OPEN_SCHEMA)
        clock = before.where("autor_id IS NULL").agg(F.max("event_us")).first()[0]
        rows = S.ingest_rows(batch, ["autor_id", "message_id", "event_time"]).select(
            "autor_id", "message_id", F.unix_micros("event_time").alias("event_us"))
        latest = rows.agg(F.max("event_us")).first()[0]
        now = max((t for t in (clock, latest) if t is not None), default=None)
        known = rows.where("autor_id IS NOT NULL AND message_id IS NOT NULL")
        if clock is not None:
            known = known.where(F.col("event_us") >= max(clock - lateness, -(1 << 63)))
        known = known.unionByName(before.where("autor_id IS NOT NULL")).distinct()
        marked = with_sessions(known, gap).persist()
        try:
            over = F.lit(False) if now is None else F.col("end_us") < max(now - gap - lateness, -(1 << 63))
            sessions = marked.where(over).groupBy("autor_id", "start_us", "end_us").agg(F.countDistinct("message_id").alias("messages"))
            write_batch(sessions.select("autor_id", F.timestamp_micros("start_us").alias("session_start"),
                                        F.timestamp_micros("end_us").alias("session_end"), "messages").hint("rebalance"),
                        f"{path}/sessions", batch_id)
            tick = spark.createDataFrame([(None, None, now)], _OPEN_SCHEMA)
            still_open = marked.where(~over).select("autor_id", "message_id", "event_us")
            write_state(still_open.unionByName(tick), f"{path}/open", batch_id)
        finally:
            marked.unpersist()

    writer = feed.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
