"""Attach attributes from a lookup that changes while the stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators import store as S
from chatpulse.operators.lookup import lookup_enrich
from chatpulse.streaming.jobs import Trigger
from chatpulse.streaming.sinks import write_batch

CHANNEL_SCHEMA = ("topic_partition int, topic_offset long, nombre_canal string, found boolean, display_name string, "
                  "category string, country string")


def channel_lookup_stream(feed: DataFrame, channels: Callable[[SparkSession], DataFrame], checkpoint: str, path: str,
                          trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write the processed stream's rows with their channel's attributes to ``path``.

    ``channels`` reads the lookup. It is called for each micro-batch, so a changed lookup counts
    from the next one on, without a restart; rows already written keep their values.
    """
    def attach(batch: DataFrame, batch_id: int) -> None:
        write_batch(lookup_enrich(S.ingest_rows(batch, ["nombre_canal"]), channels(batch.sparkSession)), path, batch_id)

    writer = feed.writeStream.foreachBatch(attach).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
