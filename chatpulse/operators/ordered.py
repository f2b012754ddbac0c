"""Order-dependent audits over a whole topic, computed without a single-task scan.

"The greatest event time published before this record" is a running maximum
over the global publish order. A plain window without partitioning would pull
every record into one task; instead the records are range-partitioned by
publish order into slices (balanced by sampling, ties split by offset), each
slice computes its local running maximum, and the maxima of all earlier
slices — one small row per slice — are carried in with a broadcast join.
The sliced table is checkpointed (reliably, in the shared checkpoint folder)
so slice numbers stay fixed even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.session import checkpoint_root
from chatpulse.sources.sinks import land

PUBLISH_ORDER = ["publish_time", "topic_partition", "topic_offset"]


def prior_max(spark: SparkSession, df: DataFrame, value: str, order: list[str] = PUBLISH_ORDER,
              slices: int | None = None, name: str = "prior_max") -> DataFrame:
    """Add ``name`` = greatest ``value`` over rows strictly earlier in ``order`` (null for the first)."""
    checkpoint_root(spark)
    slices = slices or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = (df.repartitionByRange(slices, *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    slice_max = sliced.groupBy("_slice").agg(F.max(value).alias("_smax"))
    # one row per slice: a single-partition window over it is tiny
    carry = slice_max.withColumn(
        "_carry", F.max("_smax").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_slice", "_carry")
    local = F.max(value).over(Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    out = sliced.withColumn("_local", local).join(F.broadcast(carry), "_slice")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_slice", "_local", "_carry")


def behind_watermark(spark: SparkSession, records: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Mark records whose hourly window closed before the watermark when they were published.

    A record is *behind* when some earlier-published record had an event time
    at least ``delay_minutes`` past the end of this record's hour window.
    ``lag_s`` is that greatest earlier event time minus this event time, in
    whole seconds (floored).
    """
    marked = prior_max(spark, records, "event_time")
    window_end = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    watermark = F.col("prior_max") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    behind = F.coalesce(window_end <= watermark, F.lit(False))
    lag_us = F.unix_micros("prior_max") - F.unix_micros("event_time")
    lag_s = F.call_function("div", lag_us, F.lit(1_000_000)) - F.when(lag_us % 1_000_000 < 0, 1).otherwise(0)
    return marked.withColumn("behind", behind).withColumn("lag_s", F.when(behind, lag_s))


def row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add ``name`` = position of each row in the global ``order``, from 0, without a single-task sort.

    The rows are range-partitioned into slices; each slice numbers its own rows
    and adds the number of rows in the slices before it.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = land(df.repartitionByRange(slices, *order).sortWithinPartitions(*order)
                  .withColumn("_place", F.monotonically_increasing_id()), "row-index")
    sliced = sliced.withColumn("_slice", F.shiftright("_place", 33))
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("_slice", F.coalesce(before, F.lit(0)).alias("_before"))
    return (sliced.join(F.broadcast(counts), "_slice")  # one row per slice
            .withColumn(name, F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before"))
            .drop("_slice", "_place", "_before"))
