"""Streaming sources: topics as file streams (landed Parquet) or Kafka.

Both produce the same columns as the batch readers (``value``,
``topic_partition``, ``topic_offset``, ``publish_time``), so every transform
is shared between batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatpulse.sources.tables import RAW_CHAT_SCHEMA, TOPIC_SCHEMA, table_path


def table_stream(spark: SparkSession, base: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` under ``base``, and files that arrive in it later.

    A table is a folder of part files or a single file. ``max_files_per_trigger``
    caps the input of each micro-batch (off by default); it changes batch
    boundaries, never the result.
    """
    path = table_path(base, name)
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if any(f.endswith(f"/{name}.parquet") for f in stored.inputFiles()[:1]):  # the source takes folders only
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def topic_file_stream(spark: SparkSession, base: str, name: str = "chat_topic",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed records of a topic."""
    return table_stream(spark, base, name, TOPIC_SCHEMA, max_files_per_trigger)


def raw_chat_file_stream(spark: SparkSession, base: str, name: str = "chat_raw",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed raw chat items with the declared nested schema."""
    return table_stream(spark, base, name, RAW_CHAT_SCHEMA, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as UTF-8 strings (needs the Kafka connector on the classpath).

    ``starting_offsets`` applies only to the first start; a restart resumes
    from the checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("publish_time"))
