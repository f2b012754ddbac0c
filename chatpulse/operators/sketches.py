"""Mergeable sketches: distinct counts (HLL), set overlaps (theta), quantiles (KLL),
and heavy hitters.

Sketches are built per (group, day) and merged, which is how an OLAP store
keeps them: the per-day sketches can be stored and re-merged for any range,
and the result does not depend on how days were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.sources.sinks import land

CHANNEL = "nombre_canal"

HLL_LG_K = 14          # ~0.8% standard error; exact for small sets
THETA_LG_ENTRIES = 14  # exact up to 16384 distinct values per sketch
KLL_K = 2000           # ~0.2% normalized rank error


def approx_unique_authors(store: DataFrame) -> DataFrame:
    """Per channel and day: exact distinct authors and the HLL estimate."""
    return (store.groupBy(CHANNEL, "event_date").agg(
        F.countDistinct("autor_id").alias("exact_authors"),
        F.hll_sketch_estimate(F.hll_sketch_agg("autor_id", HLL_LG_K)).cast("double").alias("approx_authors")))


def daily_author_sketches(store: DataFrame) -> DataFrame:
    """Per channel and day: the HLL sketch of authors (storable, mergeable)."""
    return store.groupBy(CHANNEL, "event_date").agg(F.hll_sketch_agg("autor_id", HLL_LG_K).alias("sketch"))


def merged_author_estimate(daily: DataFrame) -> DataFrame:
    """Whole-span distinct authors per channel from per-day sketches."""
    return daily.groupBy(CHANNEL).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_authors"))


PAIR_BLOCKS = 16


def channel_pairs(channels: DataFrame, name: str = CHANNEL) -> DataFrame:
    """Unordered pairs (channel_a < channel_b) of a table with one row per channel.

    The result has one row per pair by definition. The channels are dealt into
    blocks, and each pair of blocks is one cell of the grid, joined on its own:
    the grid spreads over many tasks, and no side is broadcast for its count of
    rows alone.
    """
    channels = land(channels.where(F.col(name).isNotNull()), "channels")
    block = F.pmod(F.xxhash64(name), F.lit(PAIR_BLOCKS))
    others = F.explode(F.sequence(F.lit(0), F.lit(PAIR_BLOCKS - 1)))

    def side(letter: str, cell: tuple[str, str]) -> DataFrame:
        values = [F.col(c).alias(f"{c}_{letter}") for c in channels.columns if c != name]
        return channels.select(F.col(name).alias(f"channel_{letter}"), *values, block.cast("int").alias(cell[0]),
                               others.alias(cell[1]))

    # a stated number of tasks: the sides are small, but their pairs are not
    tasks = max(PAIR_BLOCKS, int(channels.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    a, b = side("a", ("_row", "_column")).repartition(tasks, "_row", "_column"), side("b", ("_column", "_row"))
    return a.join(b, ["_row", "_column"]).where("channel_a < channel_b").drop("_row", "_column")


def audience_overlap(store: DataFrame) -> DataFrame:
    """Exact union, intersection and differences of every channel pair's author sets.

    Authors are reduced to distinct (author, channel) pairs first; the shared
    counts then come from a self-join on the author, whose fan-out per author is
    bounded by the number of channels that author uses (not by message volume).
    """
    members = land(store.where(F.col(CHANNEL).isNotNull()).select(CHANNEL, "autor_id").distinct(), "members")
    sizes = members.groupBy(CHANNEL).agg(F.count("autor_id").alias("size"))
    x = members.select(F.col("autor_id"), F.col(CHANNEL).alias("channel_a"))
    y = members.select(F.col("autor_id"), F.col(CHANNEL).alias("channel_b"))
    shared = (x.join(y, "autor_id").where(F.col("channel_a") < F.col("channel_b"))
              .groupBy("channel_a", "channel_b").agg(F.count(F.lit(1)).alias("inter_n")))
    pairs = channel_pairs(sizes)
    out = pairs.join(shared, ["channel_a", "channel_b"], "left").fillna(0, ["inter_n"])
    return out.select(
        "channel_a", "channel_b",
        (F.col("size_a") + F.col("size_b") - F.col("inter_n")).alias("union_n"),
        "inter_n",
        (F.col("size_a") - F.col("inter_n")).alias("a_only"),
        (F.col("size_b") - F.col("inter_n")).alias("b_only"))


def audience_overlap_approx(store: DataFrame) -> DataFrame:
    """Theta-sketch estimates of union, intersection and differences per channel pair."""
    daily = (store.where(F.col(CHANNEL).isNotNull())
             .groupBy(CHANNEL, "event_date").agg(F.theta_sketch_agg("autor_id", THETA_LG_ENTRIES).alias("sketch")))
    per_channel = daily.groupBy(CHANNEL).agg(F.theta_union_agg("sketch", THETA_LG_ENTRIES).alias("sketch"))
    pairs = channel_pairs(per_channel)
    a, b = F.col("sketch_a"), F.col("sketch_b")
    return pairs.select(
        "channel_a", "channel_b",
        F.theta_sketch_estimate(F.theta_union(a, b, THETA_LG_ENTRIES)).cast("double").alias("union_est"),
        F.theta_sketch_estimate(F.theta_intersection(a, b)).cast("double").alias("inter_est"),
        F.theta_sketch_estimate(F.theta_difference(a, b)).cast("double").alias("a_only_est"),
        F.theta_sketch_estimate(F.theta_difference(b, a)).cast("double").alias("b_only_est"))


def kll_quantiles(df: DataFrame, value: str, group: str, part: str, probs=(0.5, 0.95, 0.99),
                  k: int = KLL_K) -> DataFrame:
    """Quantiles of ``value`` per ``group`` from KLL sketches built per (group, part) and merged."""
    parts = df.groupBy(group, part).agg(F.kll_sketch_agg_bigint(F.col(value).cast("long"), k).alias("sketch"))
    merged = parts.groupBy(group).agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    cols = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("int").alias(f"p{int(round(p * 100))}")
            for p in probs]
    return merged.select(group, F.kll_sketch_get_n_bigint("sketch").cast("long").alias("n"), *cols)


def heavy_hitters(df: DataFrame, key: str, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """Approximate top ``top`` values of ``key`` with estimated counts, by Spark's frequent-items sketch.

    The sketch tracks at most ``tracked`` values at a time, whatever their
    number; estimates are exact while no more than that occur. Null is no value.
    """
    found = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {tracked}, {tracked})").alias("items"))
    items = found.select(F.explode("items").alias("i")).select(F.col("i.item").alias(key), F.col("i.count").alias("estimate"))
    rank = F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col(key))).cast("int")  # at most ``tracked`` rows
    return items.withColumn("rank", rank).where(F.col("rank") <= top)
