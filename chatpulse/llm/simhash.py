"""Near-duplicate documents by SimHash fingerprints, searched with the pigeonring principle.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
``max_bits``. The bits are cut into ``SEGMENTS`` segments laid out as a ring.
If two fingerprints differ in at most ``max_bits`` bits, some segment starts a
chain along which every prefix of ``l`` segments holds at most
``floor(l * max_bits / SEGMENTS)`` differences. The first segments of that
chain have a budget of zero, so they must be equal: they are the join key.
Longer prefixes prune the candidates before the full Hamming check. No such
pair is missed, and no others pass.

Copies share one fingerprint and are joined as one row. A chain value shared by
more than ``CROWD`` different fingerprints is not paired up: its fingerprints
are linked through the points one bit away from them, whose number grows with
the rows and not with their square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.graph import connected_components
from chatpulse.sources.sinks import land

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 16
CROWD = 200

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes`` (zero for none)."""
    if not len(hashes):
        return 0
    counts = np.zeros((8, 8), dtype=np.int64)  # [shift, byte]
    starts = np.arange(0, len(hashes), 255)  # a byte lane counts to 255
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts[shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (counts * 2 > len(hashes)).T.astype(np.uint8)  # [byte, shift]
    return int(np.packbits(bits, axis=1, bitorder="little").reshape(8).view(np.uint64)[0])


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of one text; zero when it has no words.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words than
    a shingle make one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    return majority_bits(np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64, len(words) - size + 1))


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return compute(text.cast("binary"))


def _ring(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each start on the ring: the fingerprint turned to it, and its zero-budget chain."""
    width = 64 // SEGMENTS
    chain = max(n for n in range(SEGMENTS) if n * max_bits < SEGMENTS) * width
    turned = F.expr(f"shiftleft(bits, at * {width}) | shiftrightunsigned(bits, (64 - at * {width}) % 64)")
    return (prints.select("bits", "node", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("at"))
            .select("node", "bits", "at", F.when(F.col("at") == 0, F.col("bits")).otherwise(turned).alias("turned"))
            .withColumn("chain", F.shiftrightunsigned("turned", 64 - chain)))


def _within_budgets(max_bits: int) -> Column:
    """Each prefix of the chain stays within its share of ``max_bits``; the last prefix is the whole ring."""
    width, checks = 64 // SEGMENTS, F.lit(True)
    for n in range(1, SEGMENTS + 1):
        budget = n * max_bits // SEGMENTS
        if n == SEGMENTS or (n + 1) * max_bits // SEGMENTS > budget:  # the longest prefix with this budget
            diff = F.shiftrightunsigned(F.col("a.turned").bitwiseXOR(F.col("b.turned")), 64 - n * width)
            checks = checks & (F.bit_count(diff) <= budget)
    return checks


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that join the ``node`` of any two ``bits`` at most ``max_bits`` apart.

    ``prints`` has one row per different fingerprint. Pairs in crowded chains
    may be linked through others between them, never across a gap.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    ring = _ring(prints, max_bits)
    shared = ring.groupBy("at", "chain").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ring = land(ring.join(shared, ["at", "chain"]), "simhash-ring")
    few = ring.where(F.col("n") <= CROWD)
    same = (F.col("a.at") == F.col("b.at")) & (F.col("a.chain") == F.col("b.chain"))
    pairs = (few.alias("a").join(few.alias("b"), same & (F.col("a.node") < F.col("b.node")) & _within_budgets(max_bits))
             .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    crowded = ring.where(F.col("n") > CROWD).select("node", "bits").distinct()
    return pairs.union(_links_by_midpoints(crowded, max_bits))


def _links_by_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a point half-way: exact, and free of pairs.

    Two fingerprints at most 2k bits apart share a point at most k bits from
    either. For an odd limit, one side reaches a bit further.
    """
    def reach(df: DataFrame, steps: int) -> DataFrame:
        flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
        for _ in range(steps):
            df = df.select("node", F.explode(flips).alias("flip"), "point").select(
                "node", F.col("point").bitwiseXOR(F.col("flip")).alias("point")).distinct()
        return df

    near = reach(prints.select("node", F.col("bits").alias("point")), max_bits // 2)
    least = near.groupBy("point").agg(F.min("node").alias("dst"))
    if max_bits % 2 == 0:
        return near.join(least, "point").where("node != dst").select(F.col("node").alias("src"), "dst")
    far = reach(near, 1)
    return far.join(least, "point").where("node != dst").select(F.col("node").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the columns named by ``carry``, by default the key alone),
    ``fingerprint`` (signed), ``component`` and ``kept``.

    Rows are in one component when links join them, directly or through others.
    ``component`` is its least key; null keys count as greatest. ``kept`` marks
    exactly one row of each component, one with the least key. Null and empty
    texts, and texts of blanks, have fingerprint zero and link like any other.
    """
    columns = [F.col(f"`{c}`") for c in carry or [key]]
    rows = land(docs.select(F.struct(*columns).alias("doc"), F.col(key).alias("key"),
                            fingerprint_column(F.col(text), shingle_words).alias("bits"),
                            F.monotonically_increasing_id().alias("row")), "simhash-rows")
    # a node is a fingerprint, named by its first row
    first = F.min(F.struct(F.col("key").isNull().alias("last"), F.col("key"), F.col("row")))
    prints = land(rows.groupBy("bits").agg(first.alias("least")).withColumn("node", F.col("least.row")), "simhash-prints")
    parts = connected_components(fingerprint_links(prints.select("bits", "node"), max_bits))
    part = F.coalesce("component", "node").alias("part")
    named = prints.join(parts, F.col("node") == F.col("id"), "left").select("bits", "least", part)
    heads = named.groupBy("part").agg(F.min("least").alias("head"))
    labels = land(named.join(heads, "part").select("bits", "head"), "simhash-labels")
    return rows.join(labels, "bits").select("doc", F.col("bits").alias("fingerprint"), F.col("head.key").alias("component"),
                                            (F.col("row") == F.col("head.row")).alias("kept"))
