"""Dashboard and community metrics over the merged store.

Each job reads the processed topic, builds the merged store with only the
columns it needs (so unused JSON fields are never extracted) and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import community as C
from chatpulse.operators import graph as G
from chatpulse.operators import metrics as M
from chatpulse.operators import sketches as K
from chatpulse.plans.common import start, store

CH = "nombre_canal"


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each label within each channel."""
    start(spark)
    return M.sentiment_distribution(store(spark, base, [CH, "sentimiento"]))


def sentiment_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Label counts per channel and hourly event-time bucket."""
    start(spark)
    return M.sentiment_timeline(store(spark, base, [CH, "event_time", "sentimiento"]))


def community_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: messages, distinct authors, first and last message time."""
    start(spark)
    return M.community_summary(store(spark, base, [CH, "autor_id", "event_time"]))


def author_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Per author: messages, active days, channels used, most frequent label."""
    start(spark)
    return M.author_behavior(store(spark, base, [CH, "autor_id", "event_date", "sentimiento"]))


def engagement_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and hour: messages, active authors, messages per author."""
    start(spark)
    return M.engagement_timeline(store(spark, base, [CH, "autor_id", "event_time"]))


def sentiment_cube(spark: SparkSession, base: str) -> DataFrame:
    """Label counts rolled up by channel, day and label with subtotals."""
    start(spark)
    return M.sentiment_cube(store(spark, base, [CH, "event_date", "sentimiento"]))


def sentiment_share_change(spark: SparkSession, base: str) -> DataFrame:
    """Daily label shares per channel and their change since the previous active day."""
    start(spark)
    return M.sentiment_share_change(store(spark, base, [CH, "event_date", "sentimiento"]))


def hour_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Messages per channel by UTC hour of day, total and per day of data."""
    start(spark)
    return M.hour_of_day_profile(store(spark, base, [CH, "event_time", "event_date"]))


def channel_peak_minute(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's busiest UTC minute."""
    start(spark)
    return M.channel_peak_minute(store(spark, base, [CH, "event_time"]))


def rolling_message_rate(spark: SparkSession, base: str) -> DataFrame:
    """Sliding one-hour message counts per channel, every 15 minutes."""
    start(spark)
    return M.rolling_message_rate(store(spark, base, [CH, "event_time"]))


def message_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-bucket histogram of message length per channel."""
    start(spark)
    return M.message_length_histogram(store(spark, base, [CH, "texto"]))


def message_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90, p99 of message length per channel."""
    start(spark)
    return M.message_length_quantiles(store(spark, base, [CH, "texto"]))


def channel_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per channel, the twenty words found in the most messages."""
    start(spark)
    return M.channel_token_counts(store(spark, base, [CH, "texto"]))


def repeated_message_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per channel, the five most repeated exact texts seen at least three times."""
    start(spark)
    return M.repeated_message_texts(store(spark, base, [CH, "texto"]))


def approx_unique_authors(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and day: exact and HLL-estimated distinct authors."""
    start(spark)
    return K.approx_unique_authors(store(spark, base, [CH, "autor_id", "event_date"]))


def audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Exact union, intersection and difference sizes of every channel pair's authors."""
    start(spark)
    return K.audience_overlap(store(spark, base, [CH, "autor_id"]))


def audience_overlap_approx(spark: SparkSession, base: str) -> DataFrame:
    """Theta-sketch estimates of every channel pair's audience overlap."""
    start(spark)
    return K.audience_overlap_approx(store(spark, base, [CH, "autor_id", "event_date"]))


def heavy_hitter_authors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top twenty authors by messages from a bounded-memory summary."""
    start(spark)
    rows = store(spark, base, ["autor_id"]).where("autor_id IS NOT NULL")
    return K.heavy_hitters(rows, "autor_id").select("rank", "autor_id", "estimate")


def author_chat_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each author's chat sessions, split by more than 30 minutes of silence."""
    start(spark)
    return C.author_chat_sessions(spark, store(spark, base, [CH, "autor_id", "event_time"]))


def author_daily_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of each day's active authors, how many return within seven days."""
    start(spark)
    return C.author_daily_retention(store(spark, base, ["autor_id", "event_date"]))


def new_vs_returning_authors(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and day: active authors that are new to the channel or returning."""
    start(spark)
    return C.new_vs_returning_authors(store(spark, base, [CH, "autor_id", "event_date"]))


def cross_channel_authors(spark: SparkSession, base: str) -> DataFrame:
    """Authors who chat in more than one channel, with their channels."""
    start(spark)
    return C.cross_channel_authors(store(spark, base, [CH, "autor_id"]))


def author_alias_history(spark: SparkSession, base: str) -> DataFrame:
    """Every display name an author id has used, with first and last use."""
    start(spark)
    return C.author_alias_history(store(spark, base, ["autor_id", "autor", "event_time"]))


def mention_graph_rank(spark: SparkSession, base: str) -> DataFrame:
    """Stationary rank of authors in the weighted @-mention graph."""
    start(spark)
    return G.mention_rank(spark, G.mention_edges(store(spark, base, ["autor_id", "autor", "texto"])))


def mention_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of authors linked by @-mentions."""
    start(spark)
    return G.mention_components(G.mention_edges(store(spark, base, ["autor_id", "autor", "texto"])))


def author_sentiment_shift(spark: SparkSession, base: str) -> DataFrame:
    """Per author and week: dominant label and whether it shifted since the previous active week."""
    start(spark)
    return C.author_sentiment_shift(store(spark, base, ["autor_id", "event_time", "sentimiento"]))
