"""The @-mention graph of the chat community: edges, stationary rank, components.

A mention is a run of non-blank characters starting with ``@``; its handle is
the text after the ``@``. A handle points at every author id whose display
name, with all white space removed, equals the handle exactly. Edges run from
the writer's author id to each such target (self-edges dropped), weighted by
the number of mentions.

Both graph algorithms are iterative DataFrame jobs (join + aggregate per
step). Lineage is cut with reliable ``checkpoint()`` into the session's
checkpoint folder after every step, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.text import mentions, strip_blanks
from chatpulse.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10


def mention_edges(store: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) between author ids."""
    writers = store.where(F.col("autor_id").isNotNull() & F.col("texto").isNotNull())
    # pre-aggregate mentions per (writer, handle) before joining to the handle index
    said = (writers.select(F.col("autor_id").alias("src"), F.explode(mentions(F.col("texto"))).alias("handle"))
            .groupBy("src", "handle").agg(F.count(F.lit(1)).alias("w")))
    handles = (store.where(F.col("autor_id").isNotNull() & F.col("autor").isNotNull())
               .select(strip_blanks(F.col("autor")).alias("handle"), F.col("autor_id").alias("dst")).distinct())
    edges = said.join(handles, "handle").where(F.col("src") != F.col("dst"))
    return edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def mention_rank(spark: SparkSession, edges: DataFrame, damping: float = DAMPING,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """Stationary rank with uniform teleport and dangling mass spread evenly.

    r(v) = (1-d)/N + d * (sum_{u->v} r(u) w(u,v) / out(u) + sum_{dangling u} r(u) / N),
    iterated until the largest change falls below ``tolerance``. Each step is
    one join of the rank table with the transition table plus one
    aggregation; the next step's dangling mass and the change come from a
    single small aggregate over the checkpointed result.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = _cut(spark, edges.join(out_w, "src")
                 .select("src", "dst", (F.col("w") / F.col("out")).alias("p")).repartition(parts, "src"))
    nodes = trans.select(F.col("src").alias("id")).union(trans.select(F.col("dst").alias("id"))).distinct()
    has_out = trans.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    nodes = nodes.join(has_out, "id", "left").select("id", F.col("has_out").isNull().alias("dangling"))
    nodes = _cut(spark, nodes.repartition(parts, "id"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("autor_id"), F.lit(0.0).alias("rank"))
    ranks = _cut(spark, nodes.select("id", "dangling", F.lit(1.0 / n).alias("r"), F.lit(None).cast("double").alias("prev")))
    dm = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    while True:  # each step shrinks the change by ``damping`` at least
        ranks = _cut(spark, _rank_step(ranks, trans, n, damping, dm))
        stats = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(0.0)).alias("dm"),
                          F.max(F.abs(F.col("r") - F.col("prev"))).alias("delta")).first()
        dm = stats["dm"] or 0.0
        if stats["delta"] is None or stats["delta"] < tolerance:
            break
    return ranks.select(F.col("id").alias("autor_id"), F.col("r").alias("rank"))


def _rank_step(ranks: DataFrame, trans: DataFrame, n: int, d: float, dm: float) -> DataFrame:
    """One power-iteration step; ``ranks`` is referenced once."""
    spread = ranks.join(trans, ranks["id"] == trans["src"], "left")
    items = F.array(
        F.struct(F.col("dst").alias("k"), (F.col("r") * F.col("p")).alias("v"),
                 F.lit(None).cast("double").alias("prev"), F.lit(None).cast("boolean").alias("dangling")),
        F.struct(F.col("id").alias("k"), F.lit(0.0).alias("v"), F.col("r").alias("prev"), F.col("dangling")))
    flows = spread.select(F.explode(items).alias("e")).select("e.*").where(F.col("k").isNotNull())
    agg = flows.groupBy("k").agg(F.sum("v").alias("inflow"), F.max("prev").alias("prev"),
                                  F.max("dangling").alias("dangling"))
    r = F.lit((1 - d) / n) + F.lit(d) * (F.col("inflow") + F.lit(dm / n))
    return agg.select(F.col("k").alias("id"), "dangling", r.alias("r"), "prev")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows (id, component) for every node of an undirected edge list; the least member id names a component.

    Alternating star contraction: one half-step points every greater neighbour
    of a node at the node's least neighbour, the other does the same among
    lesser neighbours, until the edge list is a set of stars. The number of
    rounds grows with the logarithm of the graph's size, not with its width,
    and there is no step limit. Self-loops and null ends are ignored.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u != v")
    pairs, seen = _cut(spark, pairs.distinct()), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return (pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
                    .union(pairs.select("v", "v")).distinct())
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = (both.join(least, F.col("u") == F.col("k")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), "m")
        moved = large.join(least, F.col("u") == F.col("k"))
        small = moved.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                               F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
        pairs = _cut(spark, small.where("u != v").distinct())


def mention_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected mention graph, labelled by least member id."""
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("autor_id"), "component", "size")
