"""Community metrics over store rows: sessions, retention, cross-channel use, aliases.

Per-author logic never gathers an author's raw rows into one task: a prolific
author (or a bot) may write a large share of all messages. Sessions are built
per (author, hour) and then merged per author; retention and first-seen dates
work on distinct (author, day) pairs, whose number per author is bounded by
the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANNEL = "nombre_canal"

# Session gap: a new session starts after more than this much silence.
GAP_MINUTES = 30


def author_chat_sessions(spark: SparkSession, store: DataFrame, gap_minutes: int = GAP_MINUTES,
                         bucket: str = "hour") -> DataFrame:
    """Chat sessions per author: a new session after more than ``gap_minutes`` of silence.

    Two phases keep a prolific author (or a bot) from landing in one task:

    1. Sessions are built within each (author, ``bucket``) group with session
       windows; the shuffle key includes the time bucket, so one author's
       events spread over as many tasks as buckets they are active in.
    2. Per author, those partial sessions (at most one per bucket plus one per
       real session) are merged in time order: a partial session starts a new
       session only when it begins more than the gap after the latest event
       seen so far. Within a partial session events are never more than the
       gap apart, so this merge is exact.
    """
    # session windows merge events strictly closer than their gap; one extra
    # microsecond makes a gap of exactly ``gap_minutes`` continue the session
    window_gap = f"{gap_minutes} minutes 1 microsecond"
    rows = store.where(F.col("autor_id").isNotNull())
    parts = (rows.groupBy("autor_id", F.date_trunc(bucket, "event_time").alias("_bucket"),
                          F.session_window("event_time", window_gap))
             .agg(F.min("event_time").alias("p_start"), F.max("event_time").alias("p_end"),
                  F.count(F.lit(1)).alias("p_n"), F.collect_set(CHANNEL).alias("p_channels")))
    by_time = Window.partitionBy("autor_id").orderBy("p_start", "p_end")
    seen = F.max("p_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(seen.isNull() | (F.col("p_start") > seen + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1).otherwise(0)
    numbered = parts.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("autor_id", "_session").agg(
        F.min("p_start").alias("session_start"), F.max("p_end").alias("session_end"),
        F.sum("p_n").alias("messages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("p_channels")))).cast("long").alias("channels"))
    return sessions.select("autor_id", "session_start", "session_end", "messages", "channels")


def author_daily_retention(store: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Of the authors active on day d, how many are active again in (d, d + horizon]."""
    days = store.where(F.col("autor_id").isNotNull()).select("autor_id", "event_date").distinct()
    nxt = F.lead("event_date").over(Window.partitionBy("autor_id").orderBy("event_date"))
    flagged = days.withColumn("next_date", nxt)
    back = F.coalesce(F.datediff("next_date", "event_date") <= horizon_days, F.lit(False))
    out = flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum(back.cast("long")).alias("returned"))
    return out.withColumn("rate", F.col("returned") / F.col("active"))


def new_vs_returning_authors(store: DataFrame) -> DataFrame:
    pairs = (store.where(F.col("autor_id").isNotNull() & F.col(CHANNEL).isNotNull())
             .select(CHANNEL, "autor_id", "event_date").distinct())
    first = F.min("event_date").over(Window.partitionBy(CHANNEL, "autor_id"))
    marked = pairs.withColumn("first_date", first)
    out = marked.groupBy(CHANNEL, "event_date").agg(
        F.count(F.lit(1)).alias("authors"),
        F.sum((F.col("event_date") == F.col("first_date")).cast("long")).alias("new_authors"))
    return out.withColumn("returning", F.col("authors") - F.col("new_authors"))


def cross_channel_authors(store: DataFrame) -> DataFrame:
    rows = store.where(F.col("autor_id").isNotNull() & F.col(CHANNEL).isNotNull())
    out = rows.groupBy("autor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.collect_set(CHANNEL)).alias("channel_list"))
    out = out.withColumn("channels", F.size("channel_list").cast("long")).where(F.col("channels") >= 2)
    return out.select("autor_id", "channels", "channel_list", "messages")


def author_alias_history(store: DataFrame) -> DataFrame:
    names = (store.where(F.col("autor_id").isNotNull() & F.col("autor").isNotNull())
             .groupBy("autor_id", "autor").agg(
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("messages")))
    many = names.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy("autor_id")))
    return many.where(F.col("_names") >= 2).drop("_names")


def author_sentiment_shift(store: DataFrame) -> DataFrame:
    """Per author and ISO week (Monday start, UTC): messages, the dominant label (most
    rows, ties to the least label) and whether it changed since the author's previous
    active week. The per-author window runs over weekly rows only."""
    weekly = (store.where(F.col("autor_id").isNotNull())
              .groupBy("autor_id", F.to_date(F.date_trunc("week", "event_time")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.mode("sentimiento", deterministic=True).alias("dominant_label")))
    prev = F.lag("dominant_label").over(Window.partitionBy("autor_id").orderBy("week_start"))
    out = weekly.withColumn("prev_label", prev)
    return out.withColumn("changed", F.when(F.col("prev_label").isNotNull(),
                                            F.col("dominant_label") != F.col("prev_label")))
