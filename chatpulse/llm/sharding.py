"""Cut a corpus into shards under a byte limit by extendible hashing.

A document belongs to the bucket named by the first bits of its key's hash. All
documents start in one bucket without bits. Only a bucket over the limit splits,
on its next bit, until each fits. The directory maps the first ``depth`` bits to
the bucket's own, shorter prefix. It is worked out from one row of sums per
directory cell; texts are read once more to receive their shard and never move.

Rows with equal keys have equal hashes, and bits cannot part them. If they alone
exceed the limit, running sums of their bytes cut them into numbered parts. Only
a single document over the limit makes a larger shard, which it has to itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.text import packed, unpacked
from chatpulse.sources.sinks import land

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 63
#: Cells per full shard, as bits: hashes seldom need more than this many splits beyond an even cut.
SPARE_BITS = 5


def hash_bits(key: Column) -> Column:
    """A non-negative hash of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def _prefix(bits: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", bits, F.lit(HASH_BITS) - depth)


def _split(cells: DataFrame, depth: int, above: int, limit: int) -> DataFrame:
    """``cells`` with ``used``, the fewest bits from ``above`` on whose bucket fits the limit (null if none)."""
    lineage = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits"))
    lineage = lineage.withColumn("bucket", F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("bits")))
    fits = lineage.groupBy("bits", "bucket").agg(F.sum("bytes").alias("sum")).where(F.col("sum") <= limit)
    used = (lineage.join(fits, ["bits", "bucket"]).groupBy("cell").agg(F.min("bits").alias("used"))
            .withColumnRenamed("cell", "of"))
    return cells.join(used, F.col("cell") == F.col("of"), "left").drop("of")


def directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """Directories (depth, rows of cell, used, copies) for rows (bits, bytes).

    ``copies`` says that several rows with the same bits exceed the limit.
    The first covers all documents. Another follows only for cells that are
    still over the limit at its depth, and looks at more bits of these alone.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, above, levels = min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS), 0, []
    while True:
        cells = sizes.groupBy(_prefix(F.col("bits"), depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), (F.min("bits") == F.max("bits")).alias("one"))
        cells = _split(land(cells, "shard-cells"), depth, above, limit)
        stuck = F.col("used").isNull() & F.col("one")
        level = land(cells.select("cell", F.when(stuck, depth).otherwise(F.col("used")).alias("used"),
                                  (stuck & (F.col("rows") > 1)).alias("copies")), "shard-directory")
        levels.append((depth, level.where("used IS NOT NULL")))
        over = level.where("used IS NULL").select("cell")
        if over.isEmpty():
            return levels
        sizes = sizes.join(over, _prefix(F.col("bits"), depth) == F.col("cell"), "left_semi")
        above, depth = depth + 1, min(HASH_BITS, depth + SPARE_BITS)


def _cut_copies(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with a part number added to ``shard``; no part of several rows exceeds the limit.

    A text over half the limit is a part of its own. The others belong to the
    half limit in which their running sum starts, so they end within a whole one.
    Sums run within the slices that tasks wrote, and are carried from slice to slice.
    """
    rows = land(rows.withColumn("place", F.monotonically_increasing_id()), "shard-copies")
    half = max(1, limit // 2)
    large = F.col("text_bytes") > half
    sizes = rows.select("place", "bits", F.call_function("shiftright", "place", F.lit(33)).alias("slice"),
                        F.when(large, 0).otherwise(F.col("text_bytes")).alias("small"), large.cast("long").alias("large"))
    key = Window.partitionBy("bits")
    slices = sizes.groupBy("bits", "slice").agg(F.sum("small").alias("small"), F.sum("large").alias("large"))
    slices = slices.select("bits", "slice", F.sum("small").over(key).alias("all_small"),
                           *((F.sum(c).over(key.orderBy("slice")) - F.col(c)).alias(f"{c}_before") for c in ("small", "large")))
    here = Window.partitionBy("bits", "slice").orderBy("place")
    start = {c: F.sum(c).over(here) - F.col(c) for c in ("small", "large")}
    sums = sizes.select("place", "bits", "slice", "large", start["small"].alias("small_start"), start["large"].alias("large_start"))
    part = F.when(F.col("large") == 0, F.floor((F.col("small_before") + F.col("small_start")) / half)).otherwise(
        F.floor(F.col("all_small") / half) + 1 + F.col("large_before") + F.col("large_start"))
    parts = sums.join(slices, ["bits", "slice"]).select("place", part.cast("string").alias("part"))
    return rows.join(parts, "place").withColumn("shard", F.concat("shard", F.lit("-"), "part")).drop("place", "part")


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``text_bytes`` (UTF-8, null as 0) and ``shard``.

    A shard is named ``b`` and its hash bits; parts of one key add ``-`` and a
    number. A column of ``docs`` with one of these names is replaced.
    """
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rows = docs.select(packed(docs), hash_bits(F.col(key)).alias("bits"), size.alias("text_bytes"))
    sizes = land(rows.select("bits", F.col("text_bytes").alias("bytes")), "shard-sizes")
    levels = directory(sizes, limit)
    used, copies = F.lit(None).cast("int"), F.lit(None).cast("boolean")
    for n, (depth, level) in enumerate(levels):
        entry = level.select(F.col("cell").alias(f"cell{n}"), F.col("used").alias(f"used{n}"), F.col("copies").alias(f"copies{n}"))
        rows = rows.join(entry, _prefix(F.col("bits"), depth) == F.col(f"cell{n}"), "left")
        used, copies = F.coalesce(used, f"used{n}"), F.coalesce(copies, f"copies{n}")
    bits = F.when(used == 0, "").otherwise(F.lpad(F.bin(_prefix(F.col("bits"), used)), used, F.lit("0")))
    rows = rows.select("doc", "bits", "text_bytes", F.concat(F.lit("b"), bits).alias("shard"), copies.alias("copies"))
    if any(not level.where("copies").isEmpty() for _, level in levels):
        rows = rows.where("NOT copies").unionByName(_cut_copies(rows.where("copies"), limit))
    return unpacked(rows, ["text_bytes", "shard"])


def write_shards(sharded: DataFrame, path: str) -> str:
    """Write each shard as one folder with one Parquet file under the new folder ``path``; returns ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return path
