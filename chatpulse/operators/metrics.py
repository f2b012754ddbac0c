"""Dashboard metrics over store rows.

Every function takes a DataFrame of store rows (columns as in
:data:`chatpulse.operators.store.STORE_COLUMNS`) and returns an aggregate.
Grouping keys are exact strings; a null channel is a group of its own
(``groupBy`` keeps nulls as a group). Aggregations combine map-side before
their shuffle, and windows only run over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import code_points, is_blank, words

CHANNEL = "nombre_canal"


def with_share(counts: DataFrame, by: list[str], n: str = "n", share: str = "share") -> DataFrame:
    """Add ``share = n / sum(n)`` within each ``by`` group (null keys are a group)."""
    return counts.withColumn(share, F.col(n) / F.sum(n).over(Window.partitionBy(*by)))


def sentiment_distribution(store: DataFrame, by: str = CHANNEL) -> DataFrame:
    counts = store.groupBy(by, "sentimiento").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, [by])


def hour_bucket(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def sentiment_timeline(store: DataFrame, grain: str = "1 hour") -> DataFrame:
    bucket = F.window("event_time", grain).getField("start") if grain != "1 hour" else hour_bucket(F.col("event_time"))
    return (store.groupBy(bucket.alias("bucket_start"), CHANNEL, "sentimiento")
            .agg(F.count(F.lit(1)).alias("n")))


def community_summary(store: DataFrame) -> DataFrame:
    return store.groupBy(CHANNEL).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("autor_id").alias("authors"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


def author_behavior(store: DataFrame) -> DataFrame:
    """Per author: messages, active days, channels, most frequent label (ties to the least)."""
    return (store.where(F.col("autor_id").isNotNull()).groupBy("autor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct(CHANNEL).alias("channels"),
        F.mode("sentimiento", deterministic=True).alias("top_label")))


def engagement_timeline(store: DataFrame) -> DataFrame:
    out = store.groupBy(CHANNEL, hour_bucket(F.col("event_time")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("autor_id").alias("authors"))
    return out.withColumn("per_author", F.try_divide(F.col("messages").cast("double"), F.col("authors")))


def sentiment_cube(store: DataFrame) -> DataFrame:
    """Counts at four grouping levels: channel-date-label, channel-label, label, total."""
    cube = (store.rollup(F.col("sentimiento"), F.col(CHANNEL), F.col("event_date"))
            .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    # rollup(sentimiento, channel, date) gives gid 0 (all), 1 (no date), 3 (label only), 7 (total)
    level = (F.when(F.col("gid") == 0, "channel_date_label").when(F.col("gid") == 1, "channel_label")
             .when(F.col("gid") == 3, "label").when(F.col("gid") == 7, "total"))
    return cube.select(level.alias("level"), CHANNEL, "event_date", "sentimiento", "n")


def sentiment_share_change(store: DataFrame) -> DataFrame:
    """Daily label shares per channel and their change since the previous active day."""
    daily = store.groupBy(CHANNEL, "event_date", "sentimiento").agg(F.count(F.lit(1)).alias("n"))
    daily = with_share(daily, [CHANNEL, "event_date"])
    days = daily.select(CHANNEL, "event_date").distinct()
    prev_day = days.withColumn(
        "prev_date", F.lag("event_date").over(Window.partitionBy(CHANNEL).orderBy("event_date")))
    cur = daily.alias("c").join(
        prev_day.alias("d"),
        (F.col("c.event_date") == F.col("d.event_date")) & F.col(f"c.{CHANNEL}").eqNullSafe(F.col(f"d.{CHANNEL}")))
    cur = cur.select(F.col(f"c.{CHANNEL}").alias(CHANNEL), F.col("c.event_date").alias("event_date"),
                     F.col("c.sentimiento").alias("sentimiento"), F.col("c.share").alias("share"),
                     F.col("d.prev_date").alias("prev_date"))
    prev = daily.select(F.col(CHANNEL).alias("p_ch"), F.col("event_date").alias("p_date"),
                        F.col("sentimiento").alias("p_label"), F.col("share").alias("p_share"))
    joined = cur.join(prev, F.col(CHANNEL).eqNullSafe(F.col("p_ch")) & (F.col("prev_date") == F.col("p_date"))
                      & (F.col("sentimiento") == F.col("p_label")), "left")
    prev_share = F.when(F.col("prev_date").isNotNull(), F.coalesce(F.col("p_share"), F.lit(0.0)))
    return joined.select(CHANNEL, "event_date", "sentimiento", "share", prev_share.alias("prev_share"),
                         (F.col("share") - prev_share).alias("delta"))


def top_n_per_group(counts: DataFrame, group: str, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within ``group`` by ``order`` (ties must be broken by ``order``).

    Spark keeps the top ``n`` rows of each group in every task before it
    shuffles them, so a large group is never sorted in one task.
    """
    return counts.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(rank) <= n)


def store_top_authors(store: DataFrame, start: dt.datetime, end: dt.datetime, n: int = 10) -> DataFrame:
    """In [start, end), each channel's authors ranked by messages (ties to least id)."""
    in_range = store.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
                           & F.col("autor_id").isNotNull() & F.col(CHANNEL).isNotNull())
    counts = in_range.groupBy(CHANNEL, "autor_id").agg(F.count(F.lit(1)).alias("messages"))
    ranked = top_n_per_group(counts, CHANNEL, [F.col("messages").desc(), F.col("autor_id")], n)
    return ranked.select(CHANNEL, "rank", "autor_id", "messages")


def hour_of_day_profile(store: DataFrame) -> DataFrame:
    days = store.select(F.countDistinct("event_date")).scalar()
    counts = store.groupBy(CHANNEL, F.hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(CHANNEL, "hour", "messages", (F.col("messages") / days).alias("per_day"))


def channel_peak_minute(store: DataFrame) -> DataFrame:
    per_minute = store.groupBy(CHANNEL, F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"))
    best = per_minute.groupBy(CHANNEL).agg(
        F.min_by(F.struct("minute", "messages"), F.struct((-F.col("messages")).alias("nk"), F.col("minute"))).alias("b"))
    return best.select(CHANNEL, F.col("b.minute").alias("peak_minute"), F.col("b.messages").alias("messages"))


def rolling_message_rate(store: DataFrame, length: str = "60 minutes", step: str = "15 minutes") -> DataFrame:
    w = F.window("event_time", length, step)
    return (store.groupBy(CHANNEL, w.getField("start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages")))


def message_length_histogram(store: DataFrame, lo: int = 0, hi: int = 200, buckets: int = 20) -> DataFrame:
    width = (hi - lo) // buckets
    length = code_points(F.col("texto"))
    bucket = F.when(length >= hi, buckets + 1).otherwise(F.floor((length - lo) / width).cast("int") + 1)
    counts = (store.where(F.col("texto").isNotNull())
              .groupBy(CHANNEL, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))
    lo_col = ((F.col("bucket") - 1) * width + lo).cast("int")
    hi_col = F.when(F.col("bucket") <= buckets, lo_col + width).cast("int")
    return counts.select(CHANNEL, "bucket", lo_col.alias("lo"), hi_col.alias("hi"), "n")


def message_length_quantiles(store: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    length = code_points(F.col("texto"))
    q = F.percentile_approx(length, list(probs), accuracy)
    out = store.where(F.col("texto").isNotNull()).groupBy(CHANNEL).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(CHANNEL, "n", *[F.col("q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def channel_token_counts(store: DataFrame, top: int = 20) -> DataFrame:
    toks = store.select(CHANNEL, F.explode(words(F.col("texto"))).alias("token"))
    counts = toks.groupBy(CHANNEL, "token").agg(F.count(F.lit(1)).alias("messages"))
    ranked = top_n_per_group(counts, CHANNEL, [F.col("messages").desc(), F.col("token")], top)
    return ranked.select(CHANNEL, F.col("rank").cast("int").alias("rank"), "token", "messages")


def repeated_message_texts(store: DataFrame, min_count: int = 3, top: int = 5) -> DataFrame:
    texts = store.where(F.col("texto").isNotNull() & ~is_blank(F.col("texto")))
    counts = texts.groupBy(CHANNEL, "texto").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    ranked = top_n_per_group(counts, CHANNEL, [F.col("n").desc(), F.col("texto")], top)
    return ranked.select(CHANNEL, F.col("rank").cast("int").alias("rank"), "texto", "n")


def store_minute_rollup(store: DataFrame) -> DataFrame:
    return store.groupBy(F.date_trunc("minute", "event_time").alias("minute"), CHANNEL, "sentimiento").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(code_points(F.col("texto")), F.lit(0))).cast("long").alias("chars"),
        F.countDistinct("autor_id").alias("authors"))

