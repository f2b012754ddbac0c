"""Learned scoring: train on annotated chat texts, evaluate on the held-out split,
and score the input topic with the trained cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import enrich as E
from chatpulse.operators import learn as LN
from chatpulse.plans.common import start
from chatpulse.plans.topic_jobs import first_delivery
from chatpulse.sources.tables import read_table, read_topic


def _task_eval(spark: SparkSession, base: str, task: str, balance: bool = False) -> DataFrame:
    start(spark)
    ann = read_table(spark, base, "annotations")
    return LN.evaluate_task(ann, LN.train_task(ann, task, balance=balance))


def emotion_model_train_eval(spark: SparkSession, base: str) -> DataFrame:
    """Train the emotion classifier on the train split; predictions for the test split."""
    return _task_eval(spark, base, "emotion")


def irony_model_train_eval(spark: SparkSession, base: str) -> DataFrame:
    """Train the irony classifier on the train split; predictions for the test split."""
    return _task_eval(spark, base, "irony")


def polarity_model_train_eval(spark: SparkSession, base: str) -> DataFrame:
    """Train the polarity classifier on the train split; predictions for the test split."""
    return _task_eval(spark, base, "polarity")


def learned_cascade_eval(spark: SparkSession, base: str) -> DataFrame:
    """The three trained classifiers chained as the cascade, against the annotators' cascade label."""
    start(spark)
    ann = read_table(spark, base, "annotations")
    cascade = LN.LearnedCascade.train(ann)
    test = (ann.where((F.col("split") == "test") & F.col("texto").isNotNull()
                      & LN.normalized_label("emotion").isNotNull() & LN.normalized_label("irony").isNotNull()
                      & LN.normalized_label("polarity").isNotNull())
            .select("annotation_id", "texto", LN.gold_cascade_label().alias("gold")))
    return cascade.label(test, "texto", "predicted").select("annotation_id", "gold", "predicted")


def learned_topic_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Label counts per channel when valid input-topic messages are scored by the trained cascade
    (each message once, at its first delivery)."""
    start(spark)
    cascade = LN.LearnedCascade.train(read_table(spark, base, "annotations"))
    valid = E.validated(read_topic(spark, base)).where(F.col("status") == E.OK)
    once = first_delivery(valid, ["message_id", "nombre_canal", "texto"])
    scored = cascade.label(once, "texto", "label").withColumn("sentimiento", LN.spanish(F.col("label")))
    return scored.groupBy("nombre_canal", "sentimiento").agg(F.count(F.lit(1)).alias("n"))
