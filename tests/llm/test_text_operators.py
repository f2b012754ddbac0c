"""Decontamination, near copies, repeated passages and exact copies against brute force, odd rows included."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from . import brute_force as plain
from chatpulse.llm import decontaminate, exact, repeats, simhash
from chatpulse.session import filtered_joins
from chatpulse.sources.sinks import land

VOCABULARY = "uno Dos tres cuatro ÇA cinco seis 7 ocho-nueve diez once doce".split()


def _texts(seed: int = 1) -> dict:
    """Made-up documents: random words, copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    passage = " ".join(rnd.choices(VOCABULARY, k=70))
    docs = {i: " ".join(rnd.choices(VOCABULARY, k=rnd.randint(1, 160))) for i in range(1, 30)}
    for i in range(30, 50):
        docs[i] = docs[i - 29] if i % 2 else f"{docs[i - 29]}\n{passage} fin"
    docs |= {50: None, 51: "", 52: " \t\n", 53: "word " * 3000, 54: passage, 55: passage.replace(" ", "  "), 56: "a\x0bb\x0cc"}
    return docs


@pytest.fixture(scope="module")
def documents(spark):
    # columns named like the operators' own
    rows = [(k, v, "x", 1, "y") for k, v in _texts().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, doc int, kept string")


def test_benchmark_passages(spark, documents):
    docs = _texts()
    items = [(1, " ".join(docs[31].split()[:25])), (2, "Tres; CUATRO!"), (3, None), (4, ""), (5, docs[54]), (5, docs[54]),
             (None, " ".join(docs[7].split()[:12]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.contamination(docs, items)
    for block in (decontaminate.BLOCK, 40):  # one pass, and several
        rows = decontaminate.mark_benchmark_text(documents, bench, block=block).collect()
        got = {r.doc_id: (r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r["items"]) for r in rows}
        assert got == expected
    assert sum(bool(v[1]) for v in expected.values()) > 5


def test_empty_benchmark_leaves_documents_clean(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert {len(r.spans) for r in decontaminate.mark_benchmark_text(documents, bench).collect()} == {0}


@pytest.mark.parametrize("crowd", [200, 1])
@pytest.mark.parametrize("max_bits", [2, 3])
def test_near_copies(documents, monkeypatch, crowd, max_bits):
    monkeypatch.setattr(simhash, "CROWD", crowd)  # 1: every shared chain is crowded
    prints = {k: plain.simhash(v) for k, v in _texts().items()}
    expected = plain.components(prints, max_bits)
    rows = simhash.near_duplicates(documents, max_bits=max_bits).collect()
    assert {r.doc.doc_id: (r.fingerprint % 2 ** 64, r.component) for r in rows} == {
        k: (prints[k], expected[k]) for k in prints}
    assert sorted(r.component for r in rows if r.kept) == sorted(set(expected.values()))


def test_links_within_a_crowd_of_near_fingerprints(spark):
    # made-up fingerprints: chains of single-bit steps, far from one another
    rnd = random.Random(3)
    bits = []
    for _ in range(12):
        value = rnd.getrandbits(64)
        for _ in range(12):
            bits.append(value)
            value ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
    bits = list(dict.fromkeys(bits))
    prints = spark.createDataFrame([(b - 2 ** 64 if b >> 63 else b, i) for i, b in enumerate(bits)], "bits long, node long")
    links = {frozenset(r) for r in simhash.fingerprint_links(prints).collect()}
    assert links == {frozenset((i, j)) for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) if (a ^ b).bit_count() <= 2}


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(None, None)] * 3 + [(4, "a b c d")] * 2, "doc_id long, text string")
    found = simhash.near_duplicates(rows).collect()
    assert sorted(str(r.component) for r in found if r.kept) == ["4", "None"]


def test_repeated_passages(spark, documents, monkeypatch):
    expected = plain.without_repeats(_texts(), repeats.WINDOW)
    for spread in (1, 5):  # copies within one task's chunk, and in different tasks
        rows = repeats.remove_repeats(documents.repartition(spread)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
        rows = repeats.remove_repeats(documents.repartition(spread), crowd=20).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert sum(v[1] for v in expected.values()) > 500
    assert repeats.remove_repeats(documents.limit(0)).collect() == []


def test_a_phrase_in_every_text_does_not_gather_windows(spark):
    rnd = random.Random(3)
    # of some phrases, the one with the smallest hash draws the most windows
    phrase = min(([f"cookie{k}-{i}" for i in range(20)] for k in range(50)), key=lambda words: repeats.rolling_hashes(
        np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64), repeats.ANCHOR).min())
    texts = [[f"w{rnd.randrange(10 ** 6)}" for _ in range(200)] for _ in range(1000)]
    rows = [(i, i, " ".join(t[:90] + phrase + t[90:]).encode()) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc long, mark long, text binary")

    def fullest(crowd: int) -> int:
        windows = repeats.spread_windows(documents, crowd).groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("n"))
        total, most = windows.agg(F.sum("n"), F.max("n")).first()
        assert total == 1000 * (220 - repeats.WINDOW + 1)
        return most

    assert fullest(10 ** 9) > 5_000 and fullest(1_000) < 600


def test_repeats_that_span_batches(spark):
    text = " ".join(f"w{i}" for i in range(70))
    copies = spark.range(0, 12, 1, 12).select((20 - F.col("id")).alias("doc_id"), F.lit(text).alias("text"))  # greatest first
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        rows = repeats.remove_repeats(copies).collect()
    finally:
        spark.conf.set(size, before)
    assert {r.doc_id: r.n_removed for r in rows} == {9: 0} | {i: 70 for i in range(10, 21)}


def test_rolling_hashes_agree_with_equality():
    words = np.array(random.Random(5).choices(range(1, 4), k=400), np.uint64)
    hashes = repeats.rolling_hashes(words, 5)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    assert len(set(hashes.tolist())) == len(set(runs)) == len(set(zip(runs, hashes.tolist())))
    assert repeats.sliding_least(words, 7).tolist() == [min(words[i:i + 7]) for i in range(len(words) - 6)]


def _exact(docs: dict) -> dict:
    groups: dict[str, list] = {}
    for key, text in docs.items():
        groups.setdefault(re.sub(plain.BLANKS, "", text or ""), []).append((-len(text or ""), key))
    return {key: (min(m)[1], len(m), key == min(m)[1], plain.sha256(text)) for text, m in groups.items() for _, key in m}


def test_exact_copies(spark, documents, tmp_path):
    documents.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    rows = exact.exact_duplicates(spark, str(tmp_path)).collect()
    assert {r.key: (r.keep_key, r.group_size, r.kept, r.digest) for r in rows} == _exact(_texts())


def test_exact_state_lasts_between_runs(spark, tmp_path):
    from chatpulse.sources.streams import table_stream
    rows = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    rows.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    exact.keep_state(table_stream(spark, str(tmp_path), "documents"), f"{tmp_path}/state")
    later = spark.createDataFrame([(2, "ab"), (7, "a  b")], rows.schema)
    later.coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    state = exact.keep_state(table_stream(spark, str(tmp_path), "documents"), f"{tmp_path}/state").collect()
    assert {(r.n, r.least.key) for r in state} == {(3, 7), (1, 6)}
    last = spark.createDataFrame([(1, "a b"), (8, "d")], rows.schema)
    last.coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    repeated = exact.keep_state(table_stream(spark, str(tmp_path), "documents"), f"{tmp_path}/state", least_n=2)
    assert [(r.n, r.least.key) for r in repeated.collect()] == [(4, 7)]


def test_exact_keeps_one_of_repeated_rows(spark, tmp_path):
    rows = [(None, None), (None, ""), (3, "x"), (3, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = exact.exact_duplicates(spark, str(tmp_path)).collect()
    assert sorted((str(r.keep_key), r.group_size) for r in found if r.kept) == [("3", 2), ("None", 2)]


def test_exact_copies_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert exact.exact_duplicates(spark, str(tmp_path)).collect() == []


def test_different_texts_with_one_digest_stop_the_job(spark, tmp_path):
    spark.createDataFrame([(1, "ab"), (2, "cd")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError):
        exact.exact_duplicates(spark, str(tmp_path), digest=lambda text: F.length(text).cast("string"))


def test_only_texts_with_copies_move_to_be_compared(spark, documents, capsys):
    digests = documents.select(exact.sha256(exact.normalised(F.col("text"))).alias("digest"))
    hits = land(digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "hits")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with filtered_joins(spark, hits.count()):
        differing = exact.differing_texts(documents, hits)
        differing.explain()
        assert differing.isEmpty()
    assert "might_contain" in capsys.readouterr().out  # a filter below the shuffle of the texts
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
