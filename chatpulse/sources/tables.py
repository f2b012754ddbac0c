"""Batch readers for the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Readers return lazy DataFrames; callers select the columns they need so the
scan reads only those (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_CHAT_SCHEMA = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
    ])),
    T.StructField("message_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("feed_channel", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer input splits than cores.

    Parsing and scoring are CPU-bound per row. Large inputs already arrive in
    many splits and are left alone (no extra shuffle); a small file stored as a
    single row group would otherwise be parsed by one task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as planned
        return df
    return df.repartition(cores) if splits < cores else df


def read_topic(spark: SparkSession, base: str, name: str = "chat_topic") -> DataFrame:
    """A topic as landed records: value, topic_partition, topic_offset, publish_time."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(base, name)))


def read_raw_chat(spark: SparkSession, base: str, name: str = "chat_raw") -> DataFrame:
    """Landed raw chat items with the declared nested schema (no inference)."""
    return spread(spark.read.schema(RAW_CHAT_SCHEMA).parquet(table_path(base, name)))
