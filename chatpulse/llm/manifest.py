"""A Merkle tree over a dataset: one digest that vouches for every row.

Each part of the dataset (say, a language) is a tree over the digests of its rows
in key order; the parts' roots are the leaves of one more tree. Two neighbouring
nodes become the digest of their concatenation; a last node without a neighbour is
digested alone.

The tree is stored as rows that link to their parent. To keep the climb short, a
link spans ``STEP`` levels: the row lists the siblings met on the way. A recursive
query starts from each leaf with the digest that its row has now, appends siblings
and folds the digest with them until a row has no parent. What it arrives at equals
the root only if the row is unchanged.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.ordered import row_index
from chatpulse.sources.sinks import land

STEP = 10
ROOT = "root"

# A sibling is the byte < or > for its side, then its digest. Digests are stored as bytes and concatenated as hex text.
_FOLD = """unhex(aggregate({path}, lower(hex({start})), (below, sibling) -> sha2(concat(
    if(startswith(sibling, X'3C'), lower(hex(substr(sibling, 2))), ''), below,
    if(startswith(sibling, X'3E'), lower(hex(substr(sibling, 2))), '')), 256)))"""
_SIBLINGS = "aggregate({path}, X'', (before, sibling) -> concat(before, substr(sibling, 2)))"
_CLIMB = f"""
WITH RECURSIVE climb(entry, parent, folded, siblings) AS (
    SELECT entry, parent, {_FOLD.format(path='path', start='found')}, {_SIBLINGS.format(path='path')} FROM {{leaves}}
    UNION ALL
    SELECT entry, n.parent, {_FOLD.format(path='n.path', start='folded')}, concat(siblings, {_SIBLINGS.format(path='n.path')})
    FROM climb JOIN {{nodes}} AS n ON climb.parent = n.node
)
SELECT entry, folded, siblings FROM climb WHERE parent IS NULL"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text; null is a dash."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _climb_block(nodes: pd.DataFrame, step: int) -> pd.DataFrame:
    """Add each node's ``path`` and the block's ``top`` to the nodes of one block, at most 2 ** step."""
    nodes = nodes.sort_values("at")
    levels, whole = [list(nodes["hash"])], nodes["size"].iloc[0] <= 1 << step
    while len(levels[-1]) > 1 if whole else len(levels) <= step:
        below = levels[-1]
        levels.append([hashlib.sha256(b"".join(below[i:i + 2]).hex().encode()).digest() for i in range(0, len(below), 2)])

    def sibling(level: list[bytes], at: int) -> bytes:
        other = at ^ 1
        return (b"<" if other < at else b">") + level[other] if other < len(level) else b""

    nodes["path"] = [[sibling(level, i >> n) for n, level in enumerate(levels[:-1])] for i in range(len(nodes))]
    nodes["top"] = levels[-1][0]
    return nodes


def _grow(nodes: DataFrame, above: Column) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``nodes`` (tree, at, size, hash and others): their linked rows, level by level, and their roots.

    ``above`` names the row that a tree's root continues in, null if nothing is above it.
    """
    step, levels, tops = STEP, [], []

    def climb_block(block: pd.DataFrame) -> pd.DataFrame:
        return _climb_block(block, step)

    height = nodes.agg(F.max("size")).first()[0] or 0
    while height:
        depth = len(levels)
        named = nodes.withColumn("block", F.shiftright("at", STEP))
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in named.schema)}, path array<binary>, top binary"
        done = F.col("size") <= 1 << STEP
        link = F.when(done, above).otherwise(F.concat_ws("/", "tree", F.lit(depth + 1), "block"))
        rows = land(named.groupBy("tree", "block").applyInPandas(climb_block, schema)
                    .withColumn("node", F.concat_ws("/", "tree", F.lit(depth), "at")).withColumn("parent", link), "manifest-level")
        levels.append(rows)
        first = rows.where(F.col("at") % (1 << STEP) == 0)
        tops.append(first.where(done).select("tree", F.col("top").alias("hash")))
        nodes = first.where(~done).select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / (1 << STEP)).alias("size"),
                                          F.col("top").alias("hash"))
        height = 0 if height <= 1 << STEP else -(-height >> STEP)
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.union(more)
    return levels, roots


def audit(rows: DataFrame, part: str, key: str, recorded: str = "recorded", found: str = "found") -> DataFrame:
    """Build the tree over the digests in ``recorded`` and check those in ``found`` against it.

    Digests are SHA-256 in lowercase hex. One row per input row: ``key``, ``leaf`` (as recorded), ``subroot`` of its part, ``root``,
    ``siblings`` (digests joined in the order of the climb), ``folded`` and ``verified``.
    Parts are ordered by their bytes, null first and a part of its own; rows by key, null
    first, then by digest, so repeated rows have a leaf each. An empty table gives no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(f"`{part}`").alias("part"), F.col(f"`{key}`").alias("key"),
                       F.unhex(recorded).alias("hash"), F.unhex(found).alias("found"))
    ordered = row_index(rows, [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("hash")])
    parts = land(ordered.groupBy("part").agg(F.min("row_index").alias("first"), F.count(F.lit(1)).alias("size")), "manifest-parts")
    if parts.isEmpty():
        return spark.createDataFrame([], f"key {rows.schema['key'].dataType.simpleString()}, leaf string, subroot string, "
                                         "root string, siblings string, folded string, verified boolean")
    parts = land(row_index(parts, [F.col("first")], "tree"), "manifest-trees")
    leaves = ordered.join(parts.withColumnRenamed("part", "of"), F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("row_index") - F.col("first")).alias("at"), "size", "hash", "key", "found")
    levels, subroots = _grow(leaves, F.concat_ws("/", F.lit(ROOT), F.lit(0), "tree"))
    subroots = land(subroots, "manifest-subroots")  # one row for each part
    forest = subroots.select(F.lit(ROOT).alias("tree"), F.col("tree").alias("at"), F.lit(parts.count()).alias("size"), "hash")
    crown, roots = _grow(forest, F.lit(None).cast("string"))
    nodes = [level.select("node", "parent", "path") for level in (*levels[1:], *crown)]
    upper = nodes[0]
    for more in nodes[1:]:
        upper = upper.union(more)
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # every leaf climbs
    try:
        leaves = levels[0].select(F.struct("key", F.col("hash").alias("leaf"), "tree").alias("entry"), "found", "parent", "path")
        climbed = land(spark.sql(_CLIMB, leaves=leaves, nodes=land(upper, "manifest-nodes")), "manifest-climb")
    finally:
        spark.conf.set(limit, before)
    root = roots.first()["hash"].hex()
    text = {name: F.lower(F.hex(name)) for name in ("leaf", "subroot", "siblings", "folded")}
    return (climbed.select("entry.*", "folded", "siblings").join(subroots.withColumnRenamed("hash", "subroot"), "tree").withColumns(text)
            .select("key", "leaf", "subroot", F.lit(root).alias("root"), "siblings", "folded", (F.col("folded") == root).alias("verified")))
