"""Similar documents, the dataset manifest and source divergence against brute force, odd rows included."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from . import brute_force as plain
from chatpulse.llm import divergence, manifest, minhash

VOCABULARY = [f"{a}{b}" for a in "ka lo mí tu ñe PRE sub".split() for b in "ra sol ción 日本 te largamente".split()]


def _families(seed: int = 3) -> dict:
    """Made-up texts: copies of a few originals with more and more changed words, so that many
    resemble an original but not each other, and odd rows."""
    rnd, docs = random.Random(seed), {}
    for family in range(4):
        original = rnd.choices(VOCABULARY, k=150)
        for copy in range(24):
            words = list(original)
            for at in rnd.sample(range(150), copy % 6):
                words[at] = rnd.choice(VOCABULARY)
            docs[1 + (copy * 37 + family) % 200] = " ".join(words)
    docs |= {300 + i: " ".join(rnd.choices(VOCABULARY, k=rnd.randint(1, 9))) for i in range(40)}
    return docs | {400: None, 401: "", 402: " \t\n", 403: "uno dos", 404: "UNO\n dos", 405: "otra " * 4000, 406: "otra " * 9}


@pytest.mark.parametrize("percent", [85, 95])
def test_similar_documents(spark, percent):
    docs = _families()
    rows = spark.createDataFrame([(k, v, 0, "x") for k, v in docs.items()], "doc_id long, text string, n int, digest string")
    got = minhash.near_duplicates(rows, percent=percent).collect()
    expected = plain.similar_components(docs, 5, percent)
    assert {r.doc.doc_id: (r.n_shingles, r.component) for r in got} == {k: (len(plain.shingles(v, 5)), expected[k]) for k, v in docs.items()}
    assert sorted(r.doc.doc_id for r in got if r.kept) == sorted(set(expected.values()))
    assert 10 < len(set(expected.values())) < len(docs) - 10


def test_sets_that_no_star_joins_are_still_compared(spark):
    docs = _families()
    sets = [(k, v) for k, v in docs.items() if plain.shingles(v, 5)]
    rows = spark.createDataFrame(sets, "row long, text string").select("row", minhash.set_column(F.col("text")).alias("s")).select("row", "s.*")
    nodes = rows.select(F.col("row").alias("node"), F.col("row").alias("part"))  # as if no star had joined anything
    pairs = minhash._missed_pairs(minhash._rare_shingles(nodes, rows, 85), 85)
    got = {(r.a, r.b) for r in pairs.collect()}
    own = {k: plain.shingles(v, 5) for k, v in sets}
    similar = {(a, b) for a in own for b in own if a < b and 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b])}
    assert len(similar) > 50
    # equal sets may share all their shingles with sets of one part only; all others must be found
    assert {(a, b) for a, b in similar if own[a] != own[b]} <= got


def test_sets_reach_python_in_small_batches(spark, monkeypatch):
    name, used = "spark.sql.execution.arrow.maxBytesPerBatch", {}
    before, land = spark.conf.get(name), minhash.land

    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    def seen(df, job):
        batches = spark.range(4000, numPartitions=1).select(together(F.repeat(F.lit("x"), 2000)).alias("n"))
        used[job] = batches.agg(F.max("n")).first()[0]
        return land(df, job)

    monkeypatch.setattr(minhash, "land", seen)
    docs = _families()
    minhash.near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert all(used[job] < 2000 for job in ("minhash-rows", "minhash-links", "minhash-shingles"))  # under 4 MB
    assert spark.conf.get(name) == before


def test_repeated_rows_without_keys_keep_one(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = minhash.near_duplicates(rows).collect()
    assert sorted((r.n_shingles, r.component, r.kept) for r in got) == [(0, None, True), (2, None, False), (2, None, True)]
    assert minhash.near_duplicates(rows.limit(0)).collect() == []


@pytest.mark.parametrize("step", [1, 2, 10])
def test_manifest_finds_changed_rows(spark, monkeypatch, step):
    monkeypatch.setattr(manifest, "STEP", step)  # short links make trees of several stored levels
    rows = [(part, key, plain.sha256(f"{part} {key}")) for part, n in ((None, 1), ("a", 11), ("z", 5), ("zz", 2), ("é", 4)) for key in range(n)]
    found = [(*r, plain.sha256("changed") if r[1] == 3 else r[2]) for r in rows]
    got = manifest.audit(spark.createDataFrame(found, "part string, key long, recorded string, found string"), "part", "key").collect()
    trees = {}
    for part, _, leaf in rows:
        trees.setdefault(part, []).append(leaf)
    tops = {part: plain.merkle(leaves) for part, leaves in trees.items()}
    root, above = plain.merkle([top for top, _ in tops.values()])
    expected = set()
    for (part, (top, paths)), more in zip(tops.items(), above):
        for key, (leaf, path) in enumerate(zip(trees[part], paths)):
            folded = plain.sha256("changed") if key == 3 else leaf
            for before, after in path + more:
                folded = plain.sha256(before + folded + after)
            expected.add((key, leaf, top, root, "".join(b + a for b, a in path + more), folded, key != 3))
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    schema = "lang string, doc_id long, recorded string, found string"
    assert manifest.audit(spark.createDataFrame([], schema), "lang", "doc_id").collect() == []
    rows = manifest.audit(spark.createDataFrame([(None, None, *[plain.sha256("x")] * 2)] * 3, schema), "lang", "doc_id").collect()
    assert len(rows) == 3 and all(r.verified for r in rows)


def test_row_digest_tells_null_from_text(spark):
    row = spark.range(1).select(manifest.row_digest(F.lit(None).cast("string"), F.lit("é-"), F.lit(7))).first()[0]
    assert row == plain.sha256("-3:é-1:7")


@pytest.mark.parametrize("cells", [divergence.BLOCK_CELLS, 20])
def test_source_divergence(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)  # 20: sources are compared in several blocks
    rnd = random.Random(5)
    docs = [(rnd.choice(["es", "pt", None]), rnd.choice(["a", "b", "ç", None]), " ".join(rnd.choices(VOCABULARY[rnd.randint(0, 20):], k=30)))
            for _ in range(120)]
    docs += [("xx", "a", "rare words"), ("xx", "b", None), ("es", "only", ""), ("es", "a", "x" * 70_000)] + [docs[0]] * 3
    rows = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, level int")
    expected = plain.divergence(docs, 12, 6)
    got = divergence.source_divergence(rows, min_docs=12, top=6).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 30
    assert divergence.source_divergence(rows.limit(0)).collect() == []
