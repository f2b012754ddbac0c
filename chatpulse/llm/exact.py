"""Exact deduplication as a stateful stream.

Each document is reduced to the digest of its normalised text. The stream keeps
one state row for every digest it has ever seen, without expiry, on disk: the
number of documents, and the key and storage location of the one that stays.
A digest seen before is a hit. The full texts of all hits are then compared, so
a document is dropped only for a text that is equal byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.text import BLANKS
from chatpulse.session import filtered_joins, run_folder
from chatpulse.sources.sinks import land
from chatpulse.sources.streams import table_stream
from chatpulse.sources.tables import read_table
from chatpulse.streaming.sinks import disk_backed_state, latest_per_key, write_batch


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes empty."""
    return F.coalesce(F.translate(text, BLANKS, ""), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _fingerprints(docs: DataFrame, key: str, text: str, digest) -> DataFrame:
    """Rows (key, digest, rank): the least ``rank`` of equal texts stays. It ends with the row's location."""
    rank = F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("shortness"), F.col(key).isNull().alias("keyless"),
                    F.col(key).alias("key"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
    return docs.select(F.col(key).alias("key"), digest(normalised(F.col(text))).alias("digest"), rank.alias("rank"))


def keep_state(stream: DataFrame, path: str, key: str = "doc_id", text: str = "text", digest=sha256,
               least_n: int = 1) -> DataFrame:
    """Run the stream over all that has arrived, and return rows (digest, n, least) with ``n`` of ``least_n`` or more.

    ``path`` holds the stream's progress and state, of all digests. Called again with the same
    ``path``, it reads only new files and adds them to what it knows.
    """
    spark = stream.sparkSession
    seen = _fingerprints(stream, key, text, digest).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("least"))
    with disk_backed_state(spark):
        query = (seen.writeStream.outputMode("update").option("checkpointLocation", f"{path}/progress")
                 .foreachBatch(lambda batch, n: write_batch(batch, f"{path}/digests", n))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return latest_per_key(spark, f"{path}/digests", ["digest"], seen.schema, f"n >= {least_n}")


def differing_texts(docs: DataFrame, hits: DataFrame, text: str = "text", digest=sha256) -> DataFrame:
    """The digests among ``hits`` whose documents don't all have the same normalised text, byte by byte.

    Planned under :func:`filtered_joins`, it moves hardly any text but those of hits.
    """
    # a digest is never null; if the planner knows, it needs no filter that hashes each text once more
    texts = docs.select(normalised(F.col(text)).alias("whole")).withColumn(
        "digest", F.coalesce(digest(F.col("whole")), F.lit("")))
    # "hit" is another column than the join's key: texts combine before they are shuffled again.
    # All hits have n > 1; saying so lets the planner filter texts by them
    groups = hits.where("n > 1").select(F.col("digest").alias("of"), F.monotonically_increasing_id().alias("hit"))
    same = texts.join(groups.hint("merge"), F.col("digest") == F.col("of"))  # one plan, however few the hits
    ends = same.groupBy("hit").agg(F.min("whole").alias("least"), F.max("whole").alias("most"), F.first("of").alias("digest"))
    return ends.where("least != most").select("digest")


def exact_duplicates(spark: SparkSession, base: str, name: str = "documents", key: str = "doc_id", text: str = "text",
                     digest=sha256) -> DataFrame:
    """One row for each row of the table ``name``: key, ``keep_key``, ``group_size``, ``kept``, ``digest``.

    Texts are equal when they are the same without ASCII white space; null
    counts as empty. Of equal texts, the longest original stays, then the least
    key (null last), then the first in storage, so exactly one row of a group is
    ``kept`` even among repeated rows. An empty table gives no rows. Should different texts ever share a
    digest, the job stops rather than drop one of them.
    """
    repeated = keep_state(table_stream(spark, base, name), run_folder(spark, "exact"), key, text, digest, least_n=2)
    hits = land(repeated, "exact-hits")
    docs = read_table(spark, base, name)
    with filtered_joins(spark, hits.count()):
        if not differing_texts(docs, hits, text, digest).isEmpty():
            raise ValueError("different texts share a digest; use a stronger one")
    known = hits.select(F.col("digest").alias("of"), "n", "least")
    rows = _fingerprints(docs, key, text, digest).join(known, F.col("digest") == F.col("of"), "left")
    return rows.select("key", F.when(F.col("n").isNull(), F.col("key")).otherwise(F.col("least.key")).alias("keep_key"),
                       F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                       (F.col("n").isNull() | (F.col("rank") == F.col("least"))).alias("kept"), "digest")
