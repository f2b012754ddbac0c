"""Scoring the input topic with Python-side models: pretrained classifiers on the
executors, or an existing analysis endpoint over HTTP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.operators import enrich as E
from chatpulse.operators import models as MD
from chatpulse.operators import replies as R
from chatpulse.plans.common import scorer, start
from chatpulse.sources.tables import read_topic

MODELS_DIR_CONF = "spark.chatpulse.models.dir"
ANALYZE_URL_CONF = "spark.chatpulse.analyze.url"
DEFAULT_ANALYZE_URL = "http://localhost:5000/analyze"
TASK_FOLDERS = ("emotion", "irony", "sentiment")


def transformer_cascade_score(spark: SparkSession, base: str) -> DataFrame:
    """Score valid input-topic messages by the model cascade on the executors.

    With ``spark.chatpulse.models.dir`` set, the models are ONNX exports of
    Spanish emotion, irony and sentiment classifiers in its ``emotion``,
    ``irony`` and ``sentiment`` sub-folders. Without it, the offline lexicon
    stands in; the ``backend`` column says which one produced each label.
    """
    start(spark)
    models_dir = spark.conf.get(MODELS_DIR_CONF, None)
    valid = E.validated(read_topic(spark, base)).where(F.col("status") == E.OK)
    if models_dir:
        def load():
            return tuple(MD.onnx_text_classifier(f"{models_dir}/{t}") for t in TASK_FOLDERS)
        scored = valid.withColumn("_c", MD.cascade_udf(load)(F.col("texto")))
    else:
        scored = scorer(spark, base).with_cascade(valid, "texto", ["topic_partition", "topic_offset"])
        scored = scored.withColumn("_c", F.struct("label", "stage", F.lit(None).cast("string").alias("error")))
    failed = F.col("_c.error").isNotNull()
    return scored.select(
        "topic_partition", "topic_offset", "message_id", "nombre_canal",
        F.col("_c.label").alias("label"), F.col("_c.stage").alias("stage"),
        F.when(failed, F.lit(labels.FAILED)).otherwise(labels.translate_label(F.col("_c.label"))).alias("sentimiento"),
        F.col("_c.error").alias("error"), F.lit("onnx" if models_dir else "lexicon").alias("backend"))


def classify_remote_endpoint(spark: SparkSession, base: str, session_factory=None) -> DataFrame:
    """Score valid input-topic messages against the analysis endpoint named by
    ``spark.chatpulse.analyze.url``: one HTTP session per task, 5 s timeout, no retry.

    Transport failures and non-200 replies keep the message as ``unknown`` with
    an error; odd replies follow the same rules as recorded replies.
    """
    start(spark)
    url = spark.conf.get(ANALYZE_URL_CONF, DEFAULT_ANALYZE_URL)
    valid = E.validated(read_topic(spark, base)).where(F.col("status") == E.OK)
    call = MD.remote_udf(url, 5.0, session_factory)
    replies = valid.select("topic_partition", "topic_offset", "message_id", "nombre_canal",
                           call(F.col("texto")).alias("_r")).select("*", "_r.*").drop("_r")
    out = R.reply_outcome(replies)
    return out.select("topic_partition", "topic_offset", "message_id", "nombre_canal", "http_status", "status",
                      "sentimiento", "error")
