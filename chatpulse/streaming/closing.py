"""Hourly label counts that are published once, when their hour closes, and never change.

An hour closes when the stream's greatest event time is ``delay`` past its end. The counts of
open hours and the clock are kept between micro-batches; a micro-batch reads only what the one
before it left, so a repeated one gives the same rows. Files follow the number of hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators import store as S
from chatpulse.streaming.jobs import SENTIMENT_SCHEMA, Trigger
from chatpulse.streaming.sinks import read_state, write_batch, write_state

LATE_SCHEMA = "topic_partition int, topic_offset long, nombre_canal string, event_time timestamp, sentimiento string"
GROUP = ["nombre_canal", "window_start", "sentimiento"]
_OPEN_SCHEMA = f"{SENTIMENT_SCHEMA}, clock timestamp"


def closed_hours_stream(feed: DataFrame, checkpoint: str, path: str, delay: dt.timedelta = dt.timedelta(minutes=10),
                        trigger: Trigger = Trigger()) -> StreamingQuery:
    """Count the processed stream's records by channel, UTC hour and label.

    ``path/closed`` gets the counts of each hour when it closes, ``path/late`` the records that
    came after that; together they hold every record of the closed hours. ``path/open`` keeps
    the counts of open hours.
    """
    def is_closed(clock: dt.datetime | None) -> Column:
        return F.coalesce(F.col("window_start") + F.lit(dt.timedelta(hours=1) + delay) <= F.lit(clock).cast("timestamp"), F.lit(False))

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the row without a count is the clock
        before = read_state(spark, f"{path}/open", batch_id, _OPEN_SCHEMA)
        clock = before.agg(F.max("clock")).first()[0]
        rows = S.ingest_rows(batch, ["nombre_canal", "event_time", "sentimiento"]).withColumn(
            "window_start", F.date_trunc("hour", "event_time"))
        counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("latest")).persist()
        try:
            latest, late = counts.agg(F.max("latest"), F.max(is_closed(clock))).first()
            if late:
                write_batch(rows.where(is_closed(clock)).drop("window_start"), f"{path}/late", batch_id)
            now = max((t for t in (clock, latest) if t is not None), default=None)
            known = before.where("n IS NOT NULL").select(*GROUP, "n").unionByName(counts.where(~is_closed(clock)).select(*GROUP, "n"))
            known = known.groupBy(*GROUP).agg(F.sum("n").alias("n"))
            write_batch(known.where(is_closed(now)).coalesce(1), f"{path}/closed", batch_id)
            tick = spark.createDataFrame([(None, None, None, None, now)], _OPEN_SCHEMA)
            still_open = known.where(~is_closed(now)).withColumn("clock", F.lit(None).cast("timestamp"))
            write_state(still_open.unionByName(tick).coalesce(1), f"{path}/open", batch_id)
        finally:
            counts.unpersist()

    writer = feed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
