"""Stored daily summaries of every channel, from which any range of dates is answered.

A summary holds a record count, a sketch of the authors and one of the text lengths. Sketches
merge without loss of accuracy, so weeks and months need no messages. Each batch of records
has summaries of its own; loading it again replaces just these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatpulse.operators.sketches import HLL_LG_K
from chatpulse.session import run_folder
from chatpulse.sources.sinks import overwrite_partitions

SUMMARIES_DIR_CONF = "spark.chatpulse.summaries.dir"
LENGTH_K = 800  # ranks of lengths are off by about 0.4%
_SCHEMA = "nombre_canal string, event_date date, records long, authors binary, lengths binary, batch string"


class DailySummaries:
    """The summaries in the folder ``path``, which the first batch creates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def load(self, rows: DataFrame, batch: str) -> None:
        """Summarise store rows (nombre_canal, event_date, autor_id, texto) that arrived as ``batch``."""
        daily = rows.groupBy("nombre_canal", "event_date").agg(
            F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("autor_id", HLL_LG_K).alias("authors"),
            F.kll_sketch_agg_bigint(F.char_length("texto").cast("long"), LENGTH_K).alias("lengths"))
        overwrite_partitions(daily.withColumn("batch", F.lit(batch)), self.path, "batch")

    def trailing(self, days: int) -> DataFrame:
        """For each channel and date with records: the metrics of the ``days`` dates that end with it."""
        try:
            stored = self.spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing loaded yet
            stored = self.spark.createDataFrame([], _SCHEMA)
        # a summary counts for its own date and the ones after it
        ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
        spans = stored.select("*", ahead).withColumn("event_date", F.date_add("event_date", F.col("ahead")))
        merged = spans.groupBy("nombre_canal", "event_date").agg(
            F.min("ahead").alias("nearest"), F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_est"),
            F.kll_merge_agg_bigint("lengths").alias("lengths")).where("nearest = 0")
        quantiles = [F.when(F.kll_sketch_get_n_bigint("lengths") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)))
                     .cast("int").alias(name) for q, name in ((0.5, "p50_length"), (0.9, "p90_length"))]
        return merged.select("nombre_canal", "event_date", "records", "authors_est", *quantiles)


def daily_summaries(spark: SparkSession, job: str) -> DailySummaries:
    """Those in the folder that ``spark.chatpulse.summaries.dir`` names; without it, new ones for this run of ``job``."""
    return DailySummaries(spark, spark.conf.get(SUMMARIES_DIR_CONF, None) or f"{run_folder(spark, job)}/summaries")
