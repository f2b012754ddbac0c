"""Jobs around the scoring models: the offline cascade on annotated texts, the
endpoint's reply log, label translation, and landed raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.operators import enrich as E
from chatpulse.operators import feeds as FD
from chatpulse.operators import lexicon as L
from chatpulse.operators import replies as R
from chatpulse.operators.metrics import with_share
from chatpulse.operators.sketches import kll_quantiles
from chatpulse.operators.text_labels import label_table, lexicon_version
from chatpulse.plans.common import scorer, start, store
from chatpulse.plans.topic_jobs import first_delivery
from chatpulse.session import run_folder
from chatpulse.sources.streams import raw_chat_file_stream
from chatpulse.sources.tables import read_raw_chat, read_table, read_topic
from chatpulse.streaming.jobs import Trigger, publish_stream


def annotated_texts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null annotated texts (exact strings)."""
    return read_table(spark, base, "annotations").select("texto").where(F.col("texto").isNotNull()).distinct()


def classify_emotion(spark: SparkSession, base: str) -> DataFrame:
    """Emotion model alone over every annotated text."""
    start(spark)
    scored = scorer(spark, base).with_models(annotated_texts(spark, base), "texto", ["texto"])
    return scored.select("texto", "emotion")


def classify_irony(spark: SparkSession, base: str) -> DataFrame:
    """Irony model alone over every annotated text."""
    start(spark)
    scored = scorer(spark, base).with_models(annotated_texts(spark, base), "texto", ["texto"])
    return scored.select("texto", F.when(F.col("ironic"), L.IRONIC).otherwise(L.NOT_IRONIC).alias("irony"))


def classify_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Polarity model alone: summed weight and label of every annotated text."""
    start(spark)
    scored = scorer(spark, base).with_models(annotated_texts(spark, base), "texto", ["texto"])
    return scored.select("texto", "score", L.polarity_label(F.col("score")).alias("polarity"))


def classify_cascade(spark: SparkSession, base: str) -> DataFrame:
    """The offline cascade with its Spanish label for every annotated text (empty text: unknown)."""
    start(spark)
    texts = annotated_texts(spark, base)
    empty = F.col("texto") == ""
    out = scorer(spark, base).with_cascade(texts, "texto", ["texto"], score_when=~empty)
    return out.select("texto", "label", "stage",
                      F.when(empty, F.lit(labels.FAILED)).otherwise(F.col("sentimiento_scored")).alias("sentimiento"))


def text_label_store(spark: SparkSession, base: str) -> DataFrame:
    """Score every distinct chat text once: a lasting table of labels that each run extends.

    Run 1 takes the valid texts of the input topic, run 2 those of the store that run 1 lacked.
    """
    table, offline = label_table(start(spark), "text_label_store"), scorer(spark, base)
    table.extend(E.validated(read_topic(spark, base)).where(F.col("status") == E.OK), offline, run=1)
    table.extend(store(spark, base, ["texto"]), offline, run=2)
    return table.read(lexicon_version(offline.lexicon)).drop("text_digest")


def cascade_model_calls(spark: SparkSession, base: str) -> DataFrame:
    """How many texts each model of the cascade scores, and how many it decides."""
    start(spark)
    texts = annotated_texts(spark, base).where(F.col("texto") != "")
    out = scorer(spark, base).with_cascade(texts, "texto", ["texto"])
    st = F.col("stage")
    e, i, p = (F.count(F.when(st == name, 1)) for name in (L.EMOTION, L.IRONY, L.POLARITY))
    totals = out.agg(e.alias("e"), i.alias("i"), p.alias("p"))
    e, i, p = F.col("e"), F.col("i"), F.col("p")
    per_model = F.array(
        F.struct(F.lit(L.EMOTION).alias("model"), (e + i + p).alias("texts"), e.alias("decided")),
        F.struct(F.lit(L.IRONY).alias("model"), (i + p).alias("texts"), i.alias("decided")),
        F.struct(F.lit(L.POLARITY).alias("model"), p.alias("texts"), p.alias("decided")))
    return totals.select(F.inline(per_model))


def text_cascade_analyze(spark: SparkSession, base: str) -> DataFrame:
    """The analysis service as a batch job: reply status and raw cascade label per requested text."""
    start(spark)
    texts = read_table(spark, base, "model_replies").select("texto").where(F.col("texto").isNotNull()).distinct()
    empty = F.col("texto") == ""
    out = scorer(spark, base).with_cascade(texts, "texto", ["texto"], score_when=~empty)
    return out.select("texto", F.when(empty, 400).otherwise(200).cast("int").alias("http_status"), "label", "stage")


def lexicon_cascade_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of the emotion lexicon against human labels on the test split."""
    start(spark)
    ann = (read_table(spark, base, "annotations")
           .where((F.col("split") == "test") & F.col("emotion").isNotNull() & F.col("texto").isNotNull()))
    texts = ann.select("annotation_id", "texto", F.lower(F.trim("emotion")).alias("gold"))
    rows = scorer(spark, base).with_models(texts, "texto", ["annotation_id"]).withColumnRenamed("emotion", "predicted")
    return rows.groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("n"))


def label_translate(spark: SparkSession, base: str) -> DataFrame:
    """Every raw label seen in 200 replies with its literal and corrected Spanish label."""
    start(spark)
    return R.translate_both(R.raw_labels(read_table(spark, base, "model_replies")))


def model_reply_apply(spark: SparkSession, base: str) -> DataFrame:
    """Each message's outcome from its latest recorded endpoint reply."""
    start(spark)
    return R.apply_replies(read_table(spark, base, "model_replies")).select("message_id", "status", "sentimiento", "error")


def model_reply_health(spark: SparkSession, base: str) -> DataFrame:
    """Daily reply volumes by status class and exact p95 latency."""
    start(spark)
    return R.reply_health(read_table(spark, base, "model_replies"))


def model_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Latency quantiles per reply status class from per-day KLL sketches merged."""
    start(spark)
    replies = read_table(spark, base, "model_replies").select(
        R.status_class(F.col("http_status")).alias("status_class"), F.to_date("replied_at").alias("day"), "latency_ms")
    return kll_quantiles(replies, "latency_ms", "status_class", "day", (0.5, 0.95, 0.99))


def model_reply_lexicon_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Endpoint label versus offline cascade label on the same texts."""
    start(spark)
    applied = R.apply_replies(read_table(spark, base, "model_replies"))
    kept = applied.where((F.col("status") == "ok") & F.col("raw_label").isNotNull())
    empty = F.col("texto").isNull() | (F.col("texto") == "")
    scored = scorer(spark, base).with_cascade(kept, "texto", ["message_id"], score_when=~empty)
    lexicon = F.when(empty, F.lit(labels.FAILED)).otherwise(F.col("sentimiento_scored"))
    return (scored.select(F.col("sentimiento").alias("endpoint"), lexicon.alias("lexicon"))
            .groupBy("endpoint", "lexicon").agg(F.count(F.lit(1)).alias("n")))


def chat_feed_publish(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Producer job: flatten landed raw chat items to six-field messages and publish them as JSON text.

    Runs as a stream over the landed files until caught up; the optional
    per-batch cap (off by default) only changes batch boundaries.
    """
    start(spark)
    run = run_folder(spark, "chat_feed_publish")
    raw = raw_chat_file_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    query = publish_stream(raw, f"{run}/_checkpoint", f"{run}/topic", Trigger(available_now=True))
    query.awaitTermination()
    return spark.read.text(f"{run}/topic")


def feed_landing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed channel and landing day: items, repeats, missing fields and late landings."""
    start(spark)
    return FD.landing_audit(read_raw_chat(spark, base))


def raw_feed_channel_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Score landed raw chat items directly; label mix per feed channel, each item once."""
    start(spark)
    items = FD.first_landing(read_raw_chat(spark, base))
    empty = F.col("message").isNull() | (F.col("message") == "")
    scored = scorer(spark, base).with_cascade(items, "message", ["message_id"], score_when=~empty)
    label = F.when(empty, F.lit(labels.FAILED)).otherwise(F.col("sentimiento_scored"))
    counts = scored.groupBy("feed_channel", label.alias("sentimiento")).agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, ["feed_channel"])


def lexicon_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Where the offline lexicon is blind: per channel and UTC day, how many valid messages
    hit at least one emotion, irony or polarity term (each message once, first delivery)."""
    start(spark)
    valid = E.validated(read_topic(spark, base)).where(F.col("status") == E.OK)
    once = first_delivery(valid.withColumn("event_date", F.to_date("event_time")),
                          ["message_id", "nombre_canal", "event_date", "texto"])
    flags = scorer(spark, base).with_models(once, "texto", ["message_id"]).select(
        "nombre_canal", "event_date", (F.col("emotion") != L.OTHERS).alias("emo"), F.col("ironic").alias("iro"),
        F.col("in_polarity").alias("pol"))
    out = flags.groupBy("nombre_canal", "event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("emo"), 1)).alias("emotion_hits"),
        F.count(F.when(F.col("iro"), 1)).alias("irony_hits"),
        F.count(F.when(F.col("pol"), 1)).alias("polarity_hits"),
        F.count(F.when(F.col("emo") | F.col("iro") | F.col("pol"), 1)).alias("any_hits"))
    return out.withColumn("coverage", F.col("any_hits") / F.col("messages"))
