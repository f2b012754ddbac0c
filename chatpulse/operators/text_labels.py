"""A lasting table of text labels, so that each distinct text is scored once per model.

Rows are kept by model version and found by the digest of their text. Later runs score
only the texts that the table lacks; a changed model has a version of its own and
starts anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatpulse.operators.lexicon import Scorer
from chatpulse.session import run_folder
from chatpulse.sources.sinks import land

LABELS_DIR_CONF = "spark.chatpulse.labels.dir"
_SCHEMA = "text_digest binary, texto string, label string, stage string, sentimiento string, scored_run int, model string"


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def lexicon_version(lexicon: DataFrame) -> str:
    """A name for the lexicon's content; repeated rows and their order don't matter."""
    terms = lexicon.select("term", "task", "label", "weight", "rank").distinct()
    total = terms.agg(F.sum(F.xxhash64(*terms.columns).cast("decimal(38,0)"))).first()[0]
    return f"lexicon-{int(total or 0) % (1 << 64):016x}"


class LabelTable:
    """The labels in the folder ``path``, which the first run creates. One job at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self, model: str) -> DataFrame:
        """The labels that ``model`` gave; its files only."""
        try:
            rows = self.spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing scored yet
            rows = self.spark.createDataFrame([], _SCHEMA)
        return rows.where(F.col("model") == model).drop("model")

    def extend(self, texts: DataFrame, scorer: Scorer, run: int) -> int:
        """Score the texts in column ``texto`` that have no label yet; returns how many.

        Texts are compared exactly. Null and empty ones are left out. The new labels appear
        together when all are written, so a failed run leaves the table as it was.
        """
        model = lexicon_version(scorer.lexicon)
        fresh = texts.select("texto").where("texto != ''").distinct().withColumn("text_digest", text_digest(F.col("texto")))
        fresh = land(fresh.join(self.read(model).select("text_digest"), "text_digest", "left_anti"), "unlabelled-texts")
        count = fresh.count()
        if count:
            scored = scorer.with_cascade(fresh, "texto", ["text_digest"]).select(
                "text_digest", "texto", "label", "stage", F.col("sentimiento_scored").alias("sentimiento"),
                F.lit(run).alias("scored_run"), F.lit(model).alias("model"))
            scored.write.mode("append").partitionBy("model").parquet(self.path)
        return count

    def label(self, rows: DataFrame, scorer: Scorer, text: str = "texto") -> DataFrame:
        """``rows`` with the stored ``label``, ``stage`` and ``sentimiento`` of their text, null where it has none."""
        known = self.read(lexicon_version(scorer.lexicon)).select("text_digest", "label", "stage", "sentimiento")
        return rows.withColumn("text_digest", text_digest(F.col(text))).join(known, "text_digest", "left").drop("text_digest")


def label_table(spark: SparkSession, job: str) -> LabelTable:
    """The table in the folder that ``spark.chatpulse.labels.dir`` names; without it, a new one for this run of ``job``."""
    return LabelTable(spark, spark.conf.get(LABELS_DIR_CONF, None) or f"{run_folder(spark, job)}/labels")
