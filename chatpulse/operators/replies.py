"""The scoring endpoint's reply log: outcomes per message, health, latency, labels.

A reply is ``(message_id, texto, replied_at, http_status, body,
transport_error, latency_ms)``. The outcome rules mirror the streaming job's
fallbacks: a transport failure or a non-200 status keeps the message with
``unknown`` and an error; a 200 reply whose body is not a JSON object, or
whose ``sentimiento`` is null or not a string, is a dead letter; an object
without ``sentimiento`` is ``desconocido``; otherwise the label is translated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions import payload as P

OK, DEGRADED, DEAD_LETTER = "ok", "degraded", "dead_letter"
ERR_CONNECTION = "Error de conexión: "


def status_class(http_status: Column) -> Column:
    return (F.when(http_status.isNull(), "transport")
            .when(http_status.between(200, 299), "2xx")
            .when(http_status.between(400, 499), "4xx")
            .when(http_status.between(500, 599), "5xx")
            .otherwise(F.concat((http_status / 100).cast("int").cast("string"), F.lit("xx"))))


def latest_reply(replies: DataFrame, key: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """One reply per ``key``: latest replied_at, then greatest status, then greatest body (nulls least)."""
    cols = [c for c in replies.columns if c not in key]
    order = F.struct(F.col("replied_at"), F.col("http_status"), F.col("body"))
    return (replies.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select(*key, *[F.col(f"r.{c}").alias(c) for c in cols]))


def with_reply_label(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``is_object``, ``has_label`` (key present) and ``raw_label`` (string or null) from ``body``."""
    df = P.with_parsed(df, body)
    v = F.col("payload")
    sent = P.field(v, "sentimiento")
    is_obj = v.isNotNull() & (F.col("kind") == "{")
    return df.withColumns({
        "is_object": F.coalesce(is_obj, F.lit(False)),
        "has_label": F.coalesce(is_obj & sent.isNotNull(), F.lit(False)),
        "raw_label": F.when(is_obj & (F.schema_of_variant(sent) == "STRING"), F.variant_get(sent, "$", "string")),
    }).drop("payload", "kind")


def apply_replies(replies: DataFrame) -> DataFrame:
    """Each message's outcome from its chosen reply."""
    return reply_outcome(latest_reply(replies))


def request_outcomes(replies: DataFrame) -> DataFrame:
    """The outcome of each request, a distinct (message_id, texto), from its own replies."""
    return reply_outcome(latest_reply(replies, ("message_id", "texto")))


def reply_outcome(replies: DataFrame) -> DataFrame:
    """``status``, ``sentimiento`` and ``error`` of each reply row (other columns kept)."""
    df = with_reply_label(replies)
    status_code = F.col("http_status")
    status = (F.when(status_code.isNull(), DEGRADED)
              .when(status_code != 200, DEGRADED)
              .when(~F.col("is_object"), DEAD_LETTER)
              .when(~F.col("has_label"), OK)
              .when(F.col("raw_label").isNull(), DEAD_LETTER)
              .otherwise(OK))
    sentimiento = (F.when(status == DEGRADED, labels.FAILED)
                   .when(status == DEAD_LETTER, F.lit(None).cast("string"))
                   .when(~F.col("has_label"), labels.UNRECOGNISED)
                   .otherwise(labels.translate_label(F.col("raw_label"), labels.CORRECTED)))
    error = (F.when(status_code.isNull(), F.concat(F.lit(ERR_CONNECTION), F.coalesce(F.col("transport_error"), F.lit(""))))
             .when(status_code != 200, F.concat(F.lit("HTTP error: "), status_code.cast("string")))
             .when(~F.col("is_object"), F.lit(P.ERROR_PREFIX + "reply body is not a JSON object"))
             .when(F.col("has_label") & F.col("raw_label").isNull(),
                   F.lit(P.ERROR_PREFIX + "'sentimiento' is not a string")))
    return df.withColumns({"status": status, "sentimiento": sentimiento, "error": error}).drop(
        "is_object", "has_label")


def nearest_rank(df: DataFrame, group: str, value: str, p: float, name: str) -> DataFrame:
    """Exact nearest-rank percentile of integer ``value`` per ``group``.

    The smallest value with at least ``p`` of the group's rows at or below it.
    Rows are first counted per (group, value), so the ordered scan runs over
    distinct values only (bounded by the value domain, not by row volume).
    """
    per_value = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("_cum", F.sum("_k").over(w)).withColumn("_n", F.sum("_k").over(Window.partitionBy(group)))
    per_mille = int(round(p * 1000))
    reached = cum.where(F.col("_cum") * 1000 >= F.col("_n") * per_mille)
    return reached.groupBy(group).agg(F.min(value).alias(name))


def reply_health(replies: DataFrame) -> DataFrame:
    """Per UTC reply day: volumes by status class and nearest-rank p95 latency."""
    st = F.col("http_status")
    day = replies.withColumn("reply_date", F.to_date("replied_at"))
    counts = day.groupBy("reply_date").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(st == 200, 1)).alias("ok"),
        F.count(F.when(st.between(400, 499), 1)).alias("client_err"),
        F.count(F.when(st.between(500, 599), 1)).alias("server_err"),
        F.count(F.when(st.isNull(), 1)).alias("transport"))
    p95 = nearest_rank(day, "reply_date", "latency_ms", 0.95, "p95_latency")
    return counts.join(p95, "reply_date", "left").withColumn("p95_latency", F.col("p95_latency").cast("int"))


def raw_labels(replies: DataFrame) -> DataFrame:
    """Distinct raw labels found in 200 replies whose body is a JSON object."""
    ok = with_reply_label(replies.where(F.col("http_status") == 200).select("body"))
    return ok.select("raw_label").where(F.col("raw_label").isNotNull()).distinct()


def translate_both(raw: DataFrame) -> DataFrame:
    return raw.select("raw_label",
                      labels.translate_label(F.col("raw_label"), labels.LITERAL).alias("literal"),
                      labels.translate_label(F.col("raw_label"), labels.CORRECTED).alias("corrected"))
