"""Near-duplicate documents by MinHash, with exact Jaccard similarities in the end.

A document is the set of its word shingles. One hash of each shingle feeds all
``BINS`` bins of a signature (one-permutation hashing); an empty bin borrows the
value of a filled one, in an order of its own that is the same for all documents
(optimal densification). ``ROWS`` bins in a row make a bucket, so similar sets meet
in some of their buckets: two with a similarity of 0.85 miss all of them once in
four million times.

Candidates are stars: in each bucket, all sets are compared with one centre, on
their full shingles, so a group of copies costs one comparison each. Sets that a
bucket has brought together but no star has joined may still be similar to one
another. They are searched by their rarest shingles, again without losing a pair:
two similar sets share one of these, at places that leave room for a large overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.graph import connected_components
from chatpulse.session import arrow_batches
from chatpulse.sources.sinks import land

SHINGLE_WORDS = 5
PERCENT = 85
ROWS = 6
BINS = 32 * ROWS

_HASH_BYTES = 6  # of each shingle's hash: enough to tell the shingles of two documents apart
_BATCH = "2m"  # of texts or hashes that a Python function gets at once
_SET = "n long, digest binary, buckets array<long>, hashes binary"


def shingle_hashes(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 48-bit hashes of the distinct shingles; a text with fewer words is one shingle, one without words none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        words, size = [b" ".join(words)], 1
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):  # the order of the words counts
        mixed = (mixed ^ single[at:at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed >> np.uint64(64 - 8 * _HASH_BYTES))


def _donors() -> np.ndarray:
    """For each bin, all bins in the order in which it asks them for a value."""
    return np.argsort(np.random.Generator(np.random.PCG64(42)).random((BINS, BINS)), axis=1)


def signature(hashes: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """The least hash in each bin, empty bins filled from their donors."""
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    bins = (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(BINS)
    np.minimum.at(least, bins.astype(np.int64), hashes)
    filled = least != np.iinfo(np.uint64).max
    empty = np.flatnonzero(~filled)
    least[empty] = least[donors[empty, filled[donors[empty]].argmax(axis=1)]]
    return least


def buckets(bins: np.ndarray) -> list[int]:
    """One signed 64-bit name for each run of ``ROWS`` bins."""
    return [xxhash.xxh64_intdigest(bins[i:i + ROWS].tobytes(), i) - (1 << 63) for i in range(0, BINS, ROWS)]


def set_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The set of a text as a struct: size, digest, buckets, hashes. A text without words has size 0 and no digest."""

    @F.pandas_udf(_SET)
    def compute(texts: pd.Series) -> pd.DataFrame:
        donors, out = _donors(), []
        for text in texts:
            found = shingle_hashes(text, shingle_words)
            if len(found):
                packed = found.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
                out.append((len(found), xxhash.xxh3_128_digest(packed), buckets(signature(found, donors)), packed))
            else:
                out.append((0, None, None, None))
        return pd.DataFrame(out, columns=["n", "digest", "buckets", "hashes"])

    return compute(text.cast("binary"))


def _unpacked(packed: bytes) -> np.ndarray:
    """The hashes of a set as numbers."""
    wide = np.zeros((len(packed) // _HASH_BYTES, 8), np.uint8)
    wide[:, :_HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _HASH_BYTES)
    return wide.view(np.int64)[:, 0]


def _land_computed(df: DataFrame, job: str) -> DataFrame:
    """Land ``df``, whose Python functions take whole texts or sets."""
    with arrow_batches(df.sparkSession, _BATCH):
        return land(df, job)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, as links (src, dst)."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            x, y = _unpacked(a), _unpacked(b)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    pairs = land(pairs, "minhash-pairs")
    # hashes are most of the data: only those of sets in a pair move
    paired = land(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "minhash-paired")
    sets = sets.select("row", "hashes").join(paired, "row", "left_semi")
    found = (pairs.join(sets.select(F.col("row").alias("a"), F.col("hashes").alias("left")), "a")
             .join(sets.select(F.col("row").alias("b"), F.col("hashes").alias("right")), "b"))
    links = found.where(similar("left", "right")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return _land_computed(links, "minhash-links")


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (shingle, node, n, at, part): the shingles of each set that a similar one must share some of.

    ``at`` is the shingle's place in its set, from the rarest on.
    """

    @F.pandas_udf("array<long>")
    def numbers(hashes: pd.Series) -> pd.Series:
        return hashes.map(_unpacked)

    shingles = _land_computed(nodes.join(sets.select(F.col("row").alias("node"), "n", "hashes"), "node").select(
        "node", "part", "n", F.explode(numbers("hashes")).alias("shingle")), "minhash-shingles")
    counted = shingles.join(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")), "shingle")
    place = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle")) - 1
    placed = counted.withColumn("at", place).where((F.col("sets") > 1) & (100 * F.col("at") <= (100 - percent) * F.col("n")))
    return land(placed.select("shingle", "node", "n", "at", "part"), "minhash-rare")


def _missed_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that share a rare shingle at places and sizes that allow enough overlap.

    An overlap is at most what follows the first common shingle in either set.
    Most sets that share a shingle are of one part already; only the others
    look for partners, so a large group is not paired with itself.
    """
    n, rest = F.col("n"), F.col("n") - F.col("at")

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) * 64)

    counts = rare.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("rows"))
    main = counts.groupBy("shingle").agg(F.max_by("part", F.struct("rows", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    rare = rare.join(main.where("parts > 1"), "shingle").withColumn("other", F.col("part") != F.col("main"))
    # the smaller set of a pair, and for the larger one the sizes that the smaller may have
    small = rare.where((100 + percent) * rest >= 2 * percent * n).select(
        "shingle", "other", F.col("node").alias("a"), F.col("n").alias("size"), F.col("part").alias("a_part"),
        size_class(n).alias("class"))
    least, most = F.ceil(n * percent / 100), F.least(n, F.floor((100 + percent) * rest / percent - n))
    large = rare.withColumns({"least": least, "most": most}).where("least <= most").select(
        "shingle", "other", F.col("node").alias("b"), "least", "most", F.col("part").alias("b_part"),
        F.explode(F.sequence(size_class(F.col("least")), size_class(F.col("most")))).alias("class"))
    fits = (F.col("size").between(F.col("least"), F.col("most"))) & (F.col("a_part") != F.col("b_part"))
    found = [x.drop("other").join(y.drop("other"), ["shingle", "class"]).where(fits)
             for x, y in ((small.where("other"), large), (small.where("NOT other"), large.where("other")))]
    return found[0].union(found[1]).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_sets(sets: DataFrame, hashes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (src, dst) between the ``row`` of sets, which join all that are similar, directly or through others.

    ``sets`` has ``row``, ``n`` and ``buckets`` of each different set; ``hashes`` has ``row``, ``n`` and
    ``hashes`` of these and maybe of others (see :func:`set_column`).
    """
    members = sets.select(F.col("row").alias("node"), "n", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("centre"), F.count(F.lit(1)).alias("members"))
    stars = land(members.join(centres.where("members > 1"), "bucket").drop("members"), "minhash-stars")
    sizes = 100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")
    pairs = stars.where(sizes & (F.col("node") != F.col("centre.node")))
    links = _confirmed(pairs.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), hashes, percent)
    parts = connected_components(links)
    stars = stars.join(parts, F.col("node") == F.col("id"), "left").select("bucket", "node", F.coalesce("component", "node").alias("part"))
    stars = land(stars, "minhash-parts")
    split = stars.groupBy("bucket").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y").select("bucket")
    apart = land(stars.join(split, "bucket", "left_semi").select("node", "part").distinct(), "minhash-apart")
    return links.union(_confirmed(_missed_pairs(_rare_shingles(apart, hashes, percent), percent), hashes, percent))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    percent: int = PERCENT, carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the columns named by ``carry``, by default the key alone),
    ``n_shingles``, ``component`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their shingle sets is
    at least ``percent``. ``component`` is the least key that links lead to; null
    keys count as greatest. ``kept`` marks exactly one row of each component, one
    with the least key, also among repeated rows. Null and empty texts, and texts
    of blanks, have no shingles and are linked with nothing: each is kept. An
    empty table gives no rows.
    """
    columns = [F.col(f"`{c}`") for c in carry or [key]]
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(f"`{key}`").alias("key"), F.monotonically_increasing_id().alias("row"),
                       set_column(F.col(f"`{text}`"), shingle_words).alias("set"))
    rows = _land_computed(rows.select("doc", "key", "row", "set.*"), "minhash-rows")
    # equal sets are one node, named by the first of their rows
    first = F.min(F.struct(F.col("key").isNull().alias("last"), F.col("key"), F.col("row")))
    nodes = land(rows.where("n > 0").groupBy("digest").agg(first.alias("least")).withColumn("node", F.col("least.row")), "minhash-nodes")
    sets = rows.select("row", "n", "buckets").join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    parts = connected_components(similar_sets(sets, rows, percent))
    named = nodes.join(parts, F.col("node") == F.col("id"), "left").select("digest", "least", F.coalesce("component", "node").alias("part"))
    heads = named.groupBy("part").agg(F.min("least").alias("head"))
    labels = land(named.join(heads, "part").select("digest", "head"), "minhash-labels")
    return rows.join(labels, "digest", "left").select(
        "doc", F.col("n").alias("n_shingles"), F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("component"),
        (F.col("head").isNull() | (F.col("row") == F.col("head.row"))).alias("kept"))
