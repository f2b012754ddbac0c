"""Batch sinks: date-partitioned tables, dynamic partition overwrite, JSON text topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatpulse.session import run_folder


def gathered(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with the rows of each value of ``by`` in as few tasks as their size allows.

    A partitioned write then makes files in proportion to the data, not one for
    every task and value. Adaptive execution splits large values and joins small ones.
    """
    return df.hint("rebalance", *by)


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet partitioned by ``by`` into a new folder; returns ``path``.

    By default an existing ``path`` is an error, so nothing already there is replaced.
    """
    gathered(df, by).write.mode(mode).partitionBy(by).parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, by: str) -> str:
    """Replace only the ``by`` partitions present in ``df``; other partitions stay as they are.

    This is a backfill: the caller names a table it owns and asks for the
    covered partitions to be replaced.
    """
    (gathered(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(by).parquet(path))
    return path


def write_text_topic(values: DataFrame, path: str, mode: str = "append") -> str:
    """Write a ``value`` column as UTF-8 text lines: the offline form of a topic."""
    values.select("value").write.mode(mode).text(path)
    return path


def write_kafka_topic(values: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic (needs the Kafka connector on the classpath)."""
    (values.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage at a copy that outlives any executor, fixes the rows
    for every later read, and tells the planner the table's exact size, so
    small results are broadcast only when they are below Spark's own threshold.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
