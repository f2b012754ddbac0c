"""Jobs over the input topic: validation, batch scoring, delivery audits.

Each job takes a session and the folder holding the landed tables and returns
a DataFrame; jobs whose purpose is to land a table write it under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions import payload as P
from chatpulse.operators import enrich as E
from chatpulse.operators.metrics import with_share
from chatpulse.plans.common import scorer, start
from chatpulse.session import run_folder
from chatpulse.sources.sinks import write_partitioned
from chatpulse.sources.tables import read_topic


def chat_batch_enrich(spark: SparkSession, base: str, mode: str = labels.CORRECTED) -> DataFrame:
    """Score every input-topic record into a typed row and land them by UTC event date.

    Dead letters stay as rows (null date partition) carrying their original text.
    """
    start(spark)
    rows = E.enrich(read_topic(spark, base), scorer(spark, base), mode)
    typed = rows.select(*E.TYPED_COLUMNS).withColumn("event_date", F.to_date("event_time"))
    path = write_partitioned(typed, f"{run_folder(spark, 'chat_batch_enrich')}/enriched", "event_date")
    return spark.read.parquet(path).select(*E.TYPED_COLUMNS)


def topic_payload_validate(spark: SparkSession, base: str) -> DataFrame:
    """Each record's first failed check (or ok) and its coerced millisecond timestamp."""
    start(spark)
    checked = P.with_checks(read_topic(spark, base))
    return checked.select("topic_partition", "topic_offset", "check",
                          P.floor_div_1000(F.col("timestamp_us")).alias("timestamp_ms"))


def first_delivery(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null message_id: the one at the least (partition, offset)."""
    keep = [c for c in columns if c != "message_id"]
    return (rows.where(F.col("message_id").isNotNull()).groupBy("message_id")
            .agg(F.min_by(F.struct(*keep), F.struct("topic_partition", "topic_offset")).alias("m"))
            .select("message_id", *[F.col(f"m.{c}").alias(c) for c in keep]))


def topic_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Daily label counts and shares per channel, each message counted once."""
    start(spark)
    rows = E.enrich(read_topic(spark, base), scorer(spark, base)).where(F.col("status") != E.DEAD_LETTER)
    once = first_delivery(rows.withColumn("event_date", F.to_date("event_time")),
                          ["message_id", "event_date", "nombre_canal", "sentimiento"])
    counts = once.groupBy("event_date", "nombre_canal", "sentimiento").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, ["event_date", "nombre_canal"])


def label_mode_compare(spark: SparkSession, base: str) -> DataFrame:
    """How scored messages split between corrected and literal labels, per channel."""
    start(spark)
    rows = E.enrich(read_topic(spark, base), scorer(spark, base)).where(F.col("status") == E.OK)
    once = first_delivery(rows, ["message_id", "nombre_canal", "sentimiento"])
    both = once.select("nombre_canal", F.col("sentimiento").alias("corrected"),
                       labels.literal_from_corrected(F.col("sentimiento")).alias("literal"))
    return both.groupBy("nombre_canal", "corrected", "literal").agg(F.count(F.lit(1)).alias("n"))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once: deliveries, distinct values, first and last publish."""
    start(spark)
    topic = read_topic(spark, base)
    ided = P.with_parsed(topic).where(F.col("kind") == "{")
    ided = ided.withColumn("message_id", P.string_field(F.col("payload"), "message_id")).where(
        F.col("message_id").isNotNull())
    # count identical values first so the per-message step sees distinct values only
    per_value = ided.groupBy("message_id", "value").agg(
        F.count(F.lit(1)).alias("k"), F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))
    out = per_value.groupBy("message_id").agg(
        F.sum("k").alias("deliveries"), F.count(F.lit(1)).alias("distinct_values"),
        F.min("first").alias("first_publish"), F.max("last").alias("last_publish"))
    return out.where(F.col("deliveries") >= 2)


DELAY_BANDS = [  # (label, upper bound in microseconds, exclusive)
    ("0-1s", 1_000_000),
    ("1-10s", 10_000_000),
    ("10-60s", 60_000_000),
    ("1-10min", 600_000_000),
    ("10-60min", 3_600_000_000),
]


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Publish delay of valid messages in fixed bands, per channel."""
    start(spark)
    checked = P.with_checks(read_topic(spark, base)).where(F.col("check").isin(P.OK, P.EMPTY_TEXT))
    # a timestamp near the lower 64-bit limit overflows to null, and is late by any measure
    delay = F.try_subtract(F.unix_micros(F.col("publish_time")), F.col("timestamp_us"))
    band = F.when(delay < 0, "negative")
    for name, upper in DELAY_BANDS:
        band = band.when(delay < upper, name)
    band = band.otherwise("1h+")
    chan = P.string_field(F.col("payload"), "nombre_canal")
    return checked.groupBy(chan.alias("nombre_canal"), band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def topic_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per publish day, top-level keys beyond the six message fields and how often they appear."""
    start(spark)
    topic = read_topic(spark, base)
    objs = P.with_parsed(topic).where(F.col("payload").isNotNull() & (F.col("kind") == "{"))
    keys = F.map_keys(F.try_variant_get(F.col("payload"), "$", "map<string,variant>"))
    extra = F.filter(keys, lambda k: ~k.isin(*P.MESSAGE_KEYS))
    exploded = objs.select(F.to_date("publish_time").alias("publish_date"), F.explode(extra).alias("extra_key"))
    return exploded.groupBy("publish_date", "extra_key").agg(F.count(F.lit(1)).alias("n"))
