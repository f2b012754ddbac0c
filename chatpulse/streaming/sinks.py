"""Idempotent micro-batch sinks for ``foreachBatch``.

Every micro-batch writes into folders keyed by its batch id with dynamic
partition overwrite, so a batch replayed after a failure replaces exactly what
its first attempt wrote and nothing else: output is exactly-once although the
writes themselves are at-least-once. Readers drop the ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chatpulse.sources.sinks import gathered

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path``, replacing that batch's earlier attempt."""
    cols = [*(partition_by or []), BATCH]
    rows = gathered(df, *partition_by) if partition_by else df
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def read_batches(spark: SparkSession, path: str, keep_batch: bool = False, schema: str | StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``.

    With ``schema`` (without the batch column), no rows when no batch has had any yet.
    """
    reader = spark.read.option("basePath", path)
    if schema is None:
        df = reader.parquet(path)
    else:
        full = f"{schema if isinstance(schema, str) else schema.toDDL()}, {BATCH} long"
        try:
            df = reader.schema(full).parquet(path)
        except AnalysisException:  # the folder comes with the first batch
            df = spark.createDataFrame([], full)
    return df if keep_batch else df.drop(BATCH)


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what the next micro-batch needs to know, in place of the state before last.

    Two states lie under ``path`` at any time: a repeated batch finds the one it read, and
    the disk holds no older ones. ``df`` must have a row, else the old state would stay.
    """
    write_batch(df, path, batch_id % 2)


def read_state(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the micro-batch before ``batch_id`` wrote; no rows for the first one."""
    return read_batches(spark, f"{path}/{BATCH}={(batch_id - 1) % 2}", schema=schema)


def latest_per_key(spark: SparkSession, path: str, key: list[str], schema: str | StructType | None = None,
                   where: str = "true") -> DataFrame:
    """For update-mode aggregates: the row from the latest batch for every ``key``.

    ``where`` leaves out rows before they are shuffled. It must be a condition that a key keeps
    meeting once it has met it, such as a least count.
    """
    df = read_batches(spark, path, keep_batch=True, schema=schema).where(where)
    others = [c for c in df.columns if c not in key and c != BATCH]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their keyed state in RocksDB on disk, with bounded memory per executor."""
    store = "spark.sql.streaming.stateStore"
    wanted = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{store}.rocksdb.boundedMemoryUsage": "true", f"{store}.rocksdb.maxMemoryUsageMB": "256",
              f"{store}.rocksdb.allowFAllocate": "false"}  # else each partition reserves megabytes for its logs
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
