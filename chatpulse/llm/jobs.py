"""The named training-data jobs: each takes a session and a folder of tables and returns one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import (arc, chat, decontaminate, divergence, exact, manifest, minhash, mixing, quality, repeats, sharding,
                           simhash, urls)
from chatpulse.session import prepare, run_folder
from chatpulse.sources.sinks import land
from chatpulse.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    docs = read_table(prepare(spark), base, "documents")
    found = simhash.near_duplicates(docs)
    return found.select(F.col("doc.doc_id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, F.lit("0"))).alias("fingerprint"),
                        F.col("component").alias("component_id"), "kept")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How often the training mix repeats each document, and how many words it takes from it."""
    planned = mixing.plan_mix(read_table(prepare(spark), base, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                          "source", "copies")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard that each document goes to, none above the byte limit."""
    return sharding.assign_shards(read_table(prepare(spark), base, "documents")).select("doc_id", "text_bytes", "shard")


def converted_archives(archives: DataFrame, id_header: str) -> DataFrame:
    """Convert ARC archives to WARC in a new shared folder, and report each response as read back.

    ``id_header`` names the HTTP header with each page's number. Of equal
    payloads, the page with the least number is the response others refer to.
    """
    spark = archives.sparkSession
    number = arc.http_header(F.col("http"), id_header).cast("long")
    records = arc.mark_revisits(arc.read_arc(archives), number)
    back = arc.read_warc(spark, arc.write_warc(records, run_folder(spark, "warc")))
    pages = land(back.where("record_type IN ('response', 'revisit')").select(
        "record_id", "record_type", "refers_to", "digest", F.length("payload").cast("long").alias("bytes"),
        number.alias("page_id")), "warc-pages")
    first = pages.where("refers_to IS NULL").select(F.col("record_id").alias("of"), F.col("page_id").alias("original"),
                                                    F.col("bytes").alias("full"))
    return pages.join(first, F.col("refers_to") == F.col("of"), "left").select(
        "page_id", F.coalesce("full", "bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("original").alias("refers_to"))


def conversation_examples(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their formatted text."""
    return chat.conversation_digests(chat.training_examples(turns))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items have passages in each document, and how many words they cover."""
    docs = read_table(prepare(spark), base, "documents").select("doc_id", "text")
    marked = decontaminate.mark_benchmark_text(docs, read_table(spark, base, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda total, x: x - total)  # ends minus starts
    return marked.select("doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays of all with the same text but for white space."""
    found = exact.exact_duplicates(prepare(spark), base)
    return found.select(F.col("key").alias("doc_id"), F.col("keep_key").alias("keep_id"), "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, by a classifier fitted to the labelled ones."""
    docs = read_table(prepare(spark), base, "documents")
    measured = land(docs.select("doc_id", quality.measures_column(F.col("text")).alias("measures")), "quality-measures")
    labels = read_table(spark, base, "labels")
    model = quality.train(measured, labels.where(~held_out(F.col("doc_id"))))
    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             quality.score_column(F.col("measures"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by curated rules and by rules mined from labelled documents.

    A page shows the document whose number ends its path. It counts as unwanted
    if that document is labelled as poor or toxic.
    """
    pages = read_table(prepare(spark), base, "pages")
    number = F.regexp_extract(urls.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    shown = pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id"))
    labels = read_table(spark, base, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return urls.judge_urls(pages, shown.join(labels, "doc_id").select("url", "unwanted"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    docs = read_table(prepare(spark), base, "documents").select("doc_id", "text")
    left = repeats.remove_repeats(docs)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents with similar word shingles that each document belongs to."""
    found = minhash.near_duplicates(read_table(prepare(spark), base, "documents"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), F.col("n_shingles"), F.col("component").alias("component_id"), "kept")


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle proof for every document, and whether it catches a length that is off by one.

    A seventh of the documents are checked with such a length, the others as they are.
    """
    docs = read_table(prepare(spark), base, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    length = F.col("n_chars").cast("long")
    digest = [manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
              for n in (length, F.when(tampered, length + 1).otherwise(length))]
    checked = manifest.audit(docs.select("doc_id", "lang", digest[0].alias("recorded"), digest[1].alias("found")), "lang", "doc_id")
    return checked.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                          F.col("folded").alias("folded_root"), "verified")


def source_word_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How much the sources of each language differ in their frequent words, and which words set each apart."""
    return divergence.source_divergence(read_table(prepare(spark), base, "documents"))
