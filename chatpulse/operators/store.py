"""The processed-message store: ingest, merge by message id, backfill.

Processed-topic records come in three JSON shapes (enriched, degraded, dead
letter). A record becomes a *store row* when it is a JSON object with a
``sentimiento`` key and an integer ``timestamp`` (milliseconds); everything
else goes to quarantine with its original text.

The *current store* keeps one row per non-null ``message_id``: the record
published last, by (publish_time, topic_partition, topic_offset). The merge is
a ``max_by`` aggregation, so it combines map-side before the shuffle (a
message redelivered many times costs one row per input partition) and its
result does not depend on how records were batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions import payload as P

STORE_COLUMNS = ["message_id", "texto", "autor", "autor_id", "nombre_canal", "event_time", "event_date",
                 "sentimiento", "status", "error"]
INGEST_COLUMNS = ["topic_partition", "topic_offset"] + STORE_COLUMNS
PUBLISH_ORDER = ["publish_time", "topic_partition", "topic_offset"]


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Processed records with ``payload``, ``kind`` and the store-row test ``is_store``."""
    v = F.col("payload")
    ts = P.field(v, "timestamp")
    df = P.with_parsed(feed)
    ts_ms = F.when(F.schema_of_variant(ts) == "BIGINT", F.variant_get(ts, "$", "bigint"))
    df = df.withColumn("timestamp_ms", ts_ms)
    is_store = ((F.col("kind") == "{") & P.field(v, "sentimiento").isNotNull()
                & F.col("timestamp_ms").between(P.MIN_MS, P.MAX_MS))
    return df.withColumn("is_store", F.coalesce(is_store, F.lit(False)))


def store_fields(columns: list[str]) -> dict[str, Column]:
    v = F.col("payload")
    sentimiento = P.as_text(P.field(v, "sentimiento"))
    event_time = P.instant(F.col("timestamp_ms"))
    exprs = {
        "message_id": P.string_field(v, "message_id"),
        "texto": P.string_field(v, "texto"),
        "autor": P.string_field(v, "autor"),
        "autor_id": P.string_field(v, "autor_id"),
        "nombre_canal": P.string_field(v, "nombre_canal"),
        "event_time": event_time,
        "event_date": F.to_date(event_time),
        "sentimiento": sentimiento,
        "status": F.when(sentimiento == labels.FAILED, "degraded").otherwise("ok"),
        "error": P.as_text(P.field(v, "error")),
    }
    return {c: exprs[c] for c in columns}


def ingest_rows(feed: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Store rows, one per processed record (redeliveries and late rows kept)."""
    columns = STORE_COLUMNS if columns is None else columns
    keep = ["topic_partition", "topic_offset"] if keep is None else keep
    df = parsed_feed(feed).where("is_store")
    return df.select(*keep, *[e.alias(c) for c, e in store_fields(columns).items()])


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Records that are not store rows, with their error (when any) and original text."""
    df = parsed_feed(feed).where(~F.col("is_store"))
    err = F.when(F.col("kind") == "{", P.as_text(P.field(F.col("payload"), "error")))
    return df.select("topic_partition", "topic_offset", "publish_time",
                     F.when(F.col("payload").isNull(), F.lit(P.ERR_INVALID_JSON)).otherwise(err).alias("error"),
                     F.col("value").alias("mensaje_original"))


def merge_latest(rows: DataFrame, columns: list[str], key: str = "message_id",
                 order: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row greatest in ``order`` (publish order by default)."""
    order = PUBLISH_ORDER if order is None else order
    payload_cols = [c for c in columns if c != key]
    latest = (rows.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*payload_cols), F.struct(*order)).alias("_row")))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in payload_cols])


def current_store(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The merged store: one current row per message_id with the requested columns."""
    columns = STORE_COLUMNS if columns is None else list(dict.fromkeys(["message_id", *columns]))
    rows = ingest_rows(feed, columns, keep=PUBLISH_ORDER[1:] + ["publish_time"])
    return merge_latest(rows, columns)


BACKFILL_COLUMNS = ["message_id", "autor_id", "nombre_canal", "event_time", "event_date", "sentimiento",
                    "status", "error", "origin"]


def rescored_rows(rescored: DataFrame) -> DataFrame:
    """Re-scored rows as store rows (exact repeats once), tagged ``origin = 'backfill'``."""
    return (rescored.distinct()
            .withColumn("event_time", F.timestamp_millis("event_ms"))
            .withColumn("event_date", F.to_date("event_time"))
            .withColumn("status", F.when(F.col("sentimiento") == labels.FAILED, "degraded").otherwise("ok"))
            .withColumn("origin", F.lit("backfill")))


def backfill(store: DataFrame, rescored: DataFrame) -> DataFrame:
    """The store after replacing every event day covered by ``rescored`` with its rows.

    Store rows on other days keep ``origin = 'stream'``; store rows on
    backfill days are removed even when the message is absent from the
    re-scored files. (The landed form of this is a dynamic partition
    overwrite by event date.)
    """
    fresh = rescored_rows(rescored)
    # the set of backfilled days is bounded by the calendar, so it is broadcast
    days = fresh.select("event_date").distinct()
    kept = store.join(F.broadcast(days), "event_date", "left_anti").withColumn("origin", F.lit("stream"))
    return kept.select(*BACKFILL_COLUMNS).unionByName(fresh.select(*BACKFILL_COLUMNS))


def latest_rescore(rescored: DataFrame) -> DataFrame:
    """One re-scored row per message_id: latest scored_at, ties to the greatest label."""
    cols = [c for c in rescored.columns if c != "message_id"]
    return (rescored.groupBy("message_id")
            .agg(F.max_by(F.struct(*cols), F.struct("scored_at", "sentimiento")).alias("r"))
            .select("message_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def feed_outcomes(feed: DataFrame) -> DataFrame:
    """Every processed record's status (unparsed, dead_letter, degraded, ok) and error class."""
    v = F.col("payload")
    df = P.with_parsed(feed)
    is_obj = F.coalesce(v.isNotNull() & (F.col("kind") == "{"), F.lit(False))
    sent = P.field(v, "sentimiento")
    status = (F.when(~is_obj, "unparsed").when(sent.isNull(), "dead_letter")
              .when(P.as_text(sent) == labels.FAILED, "degraded").otherwise("ok"))
    err = F.when(is_obj, P.string_field(v, "error"))
    return df.select("topic_partition", "topic_offset", "publish_time", status.alias("status"),
                     P.error_class(err).alias("error_class"))
