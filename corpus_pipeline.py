"""The training corpus from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage reads what the one before it wrote, so a failed run loses one stage
at most. All stages but the last return the columns of ``documents``. Rows with
nulls, empty texts and repeated rows pass through every stage; an empty table
gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import decontaminate, mixing, quality, sharding, simhash
from chatpulse.session import prepare
from chatpulse.sources.sinks import land
from chatpulse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a classifier fitted to the labelled ones rejects."""
    measured = land(docs.select("doc_id", quality.measures_column(F.col("text")).alias("measures")), "quality-measures")
    model = quality.train(measured, read_table(spark, base, "labels"))
    return docs.where(quality.score_column(quality.measures_column(F.col("text")), model) >= quality.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group of near copies."""
    found = simhash.near_duplicates(docs, carry=docs.columns)
    return found.where("kept").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = decontaminate.mark_benchmark_text(docs, read_table(spark, base, "benchmark"))
    return marked.where(F.size("spans") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target shares."""
    return mixing.mix(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Give every document its shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; returns the sharded corpus."""
    docs = read_table(prepare(spark), base, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
