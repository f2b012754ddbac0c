"""How far the sources of a language differ in their words, and by which words.

Only terms found in at least ``MIN_DOCS`` documents of a language count. They are
found by refining prefixes: first those of ``FIRST_LEVEL`` bytes that begin words in
enough documents, then prefixes twice as long of these alone, until the prefixes are
whole terms. So the many rare terms are never grouped one by one.

A document counts once for each prefix. Its terms are sorted, and each carries the
shortest level at which it differs from the term before it: there, and beyond, it is
the first of the document with its prefix. Counts can then be summed without document
ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.sources.sinks import land

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
FIRST_LEVEL = 4
#: Shares held at once when sources are compared (terms times sources), unless their pairs are more.
BLOCK_CELLS = 250_000

#: Makes ASCII letters small and every other ASCII character a blank, so that terms can be split at blanks.
_LETTERS = bytes(b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256))
_COUNTS = "lang string, source string, term binary, level int, docs long, n long"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The document and the term of each word, both as numbers, and the terms in the order of their bytes."""
    _, ends, data = texts.buffers()
    letters = pa.py_buffer(data.to_pybytes().translate(_LETTERS) if data else b"")
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, ends, letters], offset=texts.offset))
    words = split.flatten().dictionary_encode()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = np.repeat(np.arange(len(texts)), split.value_lengths())
    return doc, place[words.indices], words.dictionary.take(pa.array(order)).cast(pa.binary())


def _count_batch(batch: pa.RecordBatch) -> pa.Table:
    """Document and word counts of each language, source, term and level."""
    doc, term, terms = _words(batch["text"])
    pairs, n = np.unique(doc * len(terms) + term, return_counts=True)
    doc, term = np.divmod(pairs, max(1, len(terms)))
    real = pc.binary_length(terms).to_numpy()[term] > 0  # splitting leaves empty words at both ends of a text
    doc, term, n = doc[real], term[real], n[real]

    steps, length = np.zeros(len(term), np.int64), FIRST_LEVEL
    alike = np.flatnonzero(doc[1:] == doc[:-1]) + 1  # rows that have begun like the one before so far
    while len(alike):
        prefix = pc.binary_slice(terms, 0, length).dictionary_encode().indices.to_numpy()
        alike = alike[prefix[term[alike]] == prefix[term[alike - 1]]]
        steps[alike] += 1
        length *= 2

    names = {c: batch[c].dictionary_encode() for c in ("lang", "source")}
    rows = pa.table({**{c: found.indices.take(pa.array(doc)) for c, found in names.items()}, "term": term, "step": steps, "n": n})
    counts = rows.group_by(["lang", "source", "term", "step"], use_threads=False).aggregate([("n", "count"), ("n", "sum")]).combine_chunks()
    columns = [*(found.dictionary.take(counts[c]) for c, found in names.items()), terms.take(counts["term"]),
               pa.array((FIRST_LEVEL << counts["step"].to_numpy()).astype(np.int32)), counts["n_count"], counts["n_sum"]]
    return pa.table(columns, ["lang", "source", "term", "level", "docs", "n"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, term, level, docs, n) for all documents; null texts and names count as empty.

    A term is given by its UTF-8 bytes, so that prefixes can be cut anywhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(batch).to_batches()

    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term", "level").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def frequent_terms(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows (lang, term) for the terms in at least ``min_docs`` documents of a language."""
    counts = land(counts.groupBy("lang", "term", "level").agg(F.sum("docs").alias("docs")), "term-documents")  # each level reads it again
    longest = counts.agg(F.max(F.length("term"))).first()[0] or 0
    level, rows = FIRST_LEVEL, counts
    while True:
        prefix = F.substring("term", 1, level).alias("prefix")
        found = rows.where(F.col("level") <= level).groupBy("lang", prefix).agg(F.sum("docs").alias("docs"))
        kept = land(found.where(F.col("docs") >= min_docs).select("lang", "prefix"), "term-prefixes")
        if level >= longest:
            return kept.withColumnRenamed("prefix", "term")
        rows = counts.withColumn("prefix", prefix).join(kept, ["lang", "prefix"], "left_semi")
        level *= 2


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all words, in units of 1 / SCALE, in whole numbers throughout."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Sums of share differences between all sources over the terms of one block."""
    usual = block[block["term"].isna()].sort_values("source")
    names = usual["source"].to_numpy()
    rows = block[block["term"].notna()]
    columns, terms = pd.factorize(rows["term"])
    shares = np.repeat(usual["share"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, rows["source"].to_numpy()), columns] = rows["share"]
    lang, parts = block["lang"].iloc[0], []
    for name, own in zip(names, shares):
        parts.append(pd.DataFrame({"lang": lang, "source": name, "item": names, "value": np.abs(shares - own).sum(axis=1)}))
    out = pd.concat(parts)
    return out[out["source"] != out["item"]]


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) from documents with ``lang``, ``source`` and ``text``.

    In part ``pair``, ``item`` is each other source of the language, and ``value`` the sum of
    differences between both sources' shares of each frequent term. In part ``term``, ``item``
    is a term that the source uses more than its language does, and ``value`` by how much; the
    ``top`` ones are listed. Ranks run from the greatest value, ties by name. Null counts as
    empty text and as a source or language without a name. Sources without frequent terms are
    compared too; an empty table gives no rows.
    """
    counts = land(count_terms(docs), "term-counts")
    kept = frequent_terms(counts, min_docs)
    used = land(counts.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-uses")
    names = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = names.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"])
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / F.greatest(F.lit(BLOCK_CELLS), F.col("sources") * F.col("sources"))))
    sources = land(names.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang")
                   .withColumn("blocks", blocks), "term-sources")

    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = sources.withColumn("share", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))
    cells = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").alias("block")).union(
        usual.select("lang", "source", F.lit(None).cast("binary"), "share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    pairs = (cells.groupBy("lang", "block").applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    overall = used.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    all_words = totals.groupBy("lang").agg(F.sum("total").alias("all_words"))
    typical = shares.join(overall, ["lang", "term"]).join(all_words, "lang").withColumn(
        "value", F.col("share") - _share(F.col("all_n"), F.col("all_words"), F.col("terms"))).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")),
             typical.withColumn("item", F.col("term").cast("string")).withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term"))]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return parts[0].select(columns).union(parts[1].select(columns))
