"""Landed raw chat feeds: flattening to the six-field message, audits, direct scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_TYPES_WITH_TEXT = ["text_message", "paid_message"]


def normalize_messages(raw: DataFrame, channel: Column | str | None = None) -> DataFrame:
    """The six-field message of each raw chat item.

    ``channel`` is the channel name: a column of ``raw`` (default
    ``feed_channel``) or a constant. A missing author struct or field gives null.
    """
    if channel is None:
        chan = F.col("feed_channel")
    elif isinstance(channel, str) and channel in raw.columns:
        chan = F.col(channel)
    elif isinstance(channel, str):
        chan = F.lit(channel)
    else:
        chan = channel
    return raw.select(
        F.col("message").alias("texto"),
        F.col("author.name").alias("autor"),
        F.col("author.id").alias("autor_id"),
        F.col("message_id"),
        F.col("timestamp"),
        chan.alias("nombre_canal"))


def message_json(messages: DataFrame) -> DataFrame:
    """One ``value`` per message: UTF-8 JSON with all six keys, nulls written, non-ASCII raw."""
    body = F.struct("texto", "autor", "autor_id", "message_id", "timestamp", "nombre_canal")
    return messages.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def landing_audit(raw: DataFrame, late_after: str = "10 minutes") -> DataFrame:
    """Per feed channel and landing day: items, repeats, missing fields and late landings.

    Identical rows are counted once per distinct row first (one shuffle, with
    map-side combining of repeats), then summed per channel and day.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")
    event = F.timestamp_micros(F.col("timestamp"))
    late = F.coalesce(F.col("landed_at") > event + F.expr(f"INTERVAL {late_after}"), F.lit(False))
    return copies.groupBy("feed_channel", F.to_date("landed_at").alias("landed_date")).agg(
        F.sum(k).alias("items"),
        F.sum(k - 1).alias("repeated"),
        F.sum(F.when(F.col("message").isNull(), k).otherwise(0)).alias("no_text"),
        F.sum(F.when(F.col("author").isNull() | F.col("author.id").isNull(), k).otherwise(0)).alias("no_author"),
        F.sum(F.when(F.col("timestamp").isNull(), k).otherwise(0)).alias("no_time"),
        F.sum(F.when(late, k).otherwise(0)).alias("late"))


def first_landing(raw: DataFrame) -> DataFrame:
    """Scorable chat items, one per message_id: least landed_at, then message, then feed_channel."""
    items = raw.where(F.col("message_type").isin(*MESSAGE_TYPES_WITH_TEXT) & F.col("message_id").isNotNull())
    order = F.struct(F.col("landed_at"), F.col("message"), F.col("feed_channel"))
    return (items.groupBy("message_id")
            .agg(F.min_by(F.struct("message", "feed_channel"), order).alias("m"))
            .select("message_id", "m.message", "m.feed_channel"))
