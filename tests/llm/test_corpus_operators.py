"""Mixing, sharding, chat examples, archives, quality and URL filters on small made-up tables."""

import base64
import gzip
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import arc, chat, jobs, mixing, quality, sharding, urls

from .brute_force import sha256


def _targets(sizes: dict, share: float = 1.5) -> dict:
    """Water filling, one source at a time."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    most, full = {s: 2.0 * n for s, n in sizes.items()}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(most[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: most[s] if s in full else rest * w / open_weight for s, w in weights.items()}
        over = {s for s in sizes if s not in full and target[s] > most[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 60), rnd.choice(["a", "b", "B", "é", None, "c"]), "x") for i in range(3000)]
    rows += [(3000 + i, "w " * 20, "a", "x") for i in range(1500)] + [(None, None, "a", "x"), (5, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    planned = mixing.plan_mix(docs).toPandas()
    sizes, taken = {}, {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = _targets(sizes)
    for r in planned.itertuples():
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(expected[r.source]))
        assert r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    assert all(abs(taken[s] - expected[s]) < 0.02 * expected[s] for s in sizes)
    assert mixing.plan_mix(docs.repartition(7)).groupBy("copies").count().orderBy("copies").collect() == \
        mixing.plan_mix(docs).groupBy("copies").count().orderBy("copies").collect()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == planned.copies.sum()


def test_mix_of_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_shards_fit_their_limit(spark, tmp_path):
    rnd = random.Random(4)
    rows = [(i, "é" * rnd.randint(0, 400), "x") for i in range(2000)] + [(None, None, "x"), (-1, "z" * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.assign_shards(docs, limit=5000)
    shards = placed.groupBy("shard").agg(F.sum("text_bytes").alias("bytes"), F.count("*").alias("n"), F.min("doc_id").alias("id"))
    found = shards.collect()
    assert [(r.n, r.id) for r in found if r.bytes > 5000] == [(1, -1)]  # only the document that is too large itself
    assert sum(r.n for r in found) == len(rows)
    names = [r.shard for r in found]
    assert not [(a, b) for a in names for b in names if a != b and b.startswith(a)]  # a bucket that split holds nothing
    written = spark.read.parquet(sharding.write_shards(placed, f"{tmp_path}/shards"))
    assert written.count() == len(rows)
    assert all(len({f for f in files}) == 1 for files in written.select("shard", F.input_file_name().alias("f")).distinct()
               .groupBy("shard").agg(F.collect_list("f")).toPandas().iloc[:, 1])


def test_copies_of_one_key_split_too(spark):
    rows = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit("x" * 100).alias("text"))
    shards = sharding.assign_shards(rows, limit=20_000).groupBy("shard").agg(F.sum("text_bytes").alias("b")).collect()
    assert max(r.b for r in shards) <= 20_000 and sum(r.b for r in shards) == 300_000


def test_long_copies_of_one_key_fit_their_limit(spark):
    sizes = [600, 600, 300, 0, 500, 1500, 600, 499, 1, 501, 1000, 200] * 5
    for key in (7, None):
        rows = spark.createDataFrame([(key, "x" * n) for n in sizes] + [(8, "y")], "doc_id long, text string").repartition(5)
        placed = sharding.assign_shards(rows, limit=1000).groupBy("shard").agg(F.collect_list("text_bytes").alias("b")).collect()
        assert sorted(n for r in placed for n in r.b) == sorted([*sizes, 1])
        assert [r.b for r in placed if sum(r.b) > 1000] == [[1500]] * 5  # only texts that are too large themselves


def test_small_and_empty_tables_make_one_shard(spark):
    one = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r.shard for r in sharding.assign_shards(one).collect()} == {"b"}
    assert sharding.assign_shards(one.limit(0)).count() == 0


def test_chat_examples_round_trip(spark):
    # made-up turns that hold the template's markers, backslashes, nulls and ties
    hard = "<|end|>\n<|\\turn|>a<|text|> \\<|\\\\end|> $1 \\"
    talks = {1: [("user", hard), ("assistant", hard), ("user", "ñ"), ("assistant", ""), ("user", "bye")],
             2: [("user", "only a question")], 3: [("assistant", "first"), ("assistant", "second")],
             4: [("a<|text|>b", None), (None, "x\n\ny")], None: [("user", "q"), ("assistant", "a" * 50_000)]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(turns)
    for r in examples.where("loss_start IS NOT NULL").collect():
        assert r.text.startswith(chat.TURN) and r.text.endswith(chat.END) and r.text.count(chat.TURN) == r.upto
        assert len(r.text) == r.loss_start + r.loss_chars + len(chat.END)  # the target comes last
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv, said in talks.items():
        loss = "".join(t or "" for r, t in said if r == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in said))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha256(loss))
    assert examples.where("conv_id = 3").count() == 2


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more = "" if version == 1 else " 200 - - 0 f.arc"
    about = f"{version} 0 x\nfields\n\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 2003 text/plain{more} {len(about)}\n".encode() + about
    for url, content in records:
        out += f"{url} 192.0.2.9 20030405060708 text/html{more} {len(content)}\n".encode() + content + b"\n"
    return out


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_archives_convert_and_read_back(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n"
    bodies = [b"<p>one</p>\r\n\r\nWARC/1.1\r\n", b"", bytes(range(256)) * 300, b"<p>one</p>\r\n\r\nWARC/1.1\r\n", b""]
    pages = [(f"http://a.example/{i} b", http % i + body) for i, body in enumerate(bodies)]
    archives = spark.createDataFrame([("v1", _arc(1, pages[:3])), ("v2", _arc(2, pages[3:] + [("dns:a", b"1.2.3.4")])),
                                      ("broken", _arc(1, pages[:1])[:-9]), ("none", None)], "path string, content binary")
    number = arc.http_header(F.col("http"), "X-Id").cast("int")
    records = arc.mark_revisits(arc.read_arc(archives), number)
    back = arc.read_warc(spark, arc.write_warc(records, f"{tmp_path}/warc")).withColumn("id", number).collect()
    assert sorted(r.record_type for r in back) == ["damaged", "resource", "response", "response", "response", "revisit", "revisit"] + ["warcinfo"] * 3
    by_id = {r.id: r for r in back if r.id is not None}
    for i, body in enumerate(bodies):
        first = bodies.index(body)
        assert by_id[i].digest == _digest(body) and by_id[i].uri == f"http://a.example/{i} b"
        assert by_id[i].refers_to == (None if first == i else by_id[first].record_id)
        assert bytes(by_id[i].payload) == (body if first == i else b"")
        assert by_id[i].date == "2003-04-05T06:07:08Z"
    named = {r.page_id: r for r in jobs.converted_archives(archives, "X-Id").where("page_id IS NOT NULL").collect()}
    assert {i: (r.payload_bytes, r.refers_to) for i, r in named.items()} == {
        i: (len(b), None if bodies.index(b) == i else bodies.index(b)) for i, b in enumerate(bodies)}


def test_a_damaged_archive_is_noticed(spark, tmp_path):
    records = arc.read_arc(spark.createDataFrame([("a", _arc(1, [("u", b"HTTP/1.1 200 OK\r\n\r\nabc")]))], "path string, content binary"))
    arc.write_warc(arc.mark_revisits(records), f"{tmp_path}/warc")
    whole = b"".join(gzip.decompress(part.read_bytes()) for part in (tmp_path / "warc").glob("part-*"))
    assert len(list(arc.warc_records(gzip.compress(whole)))) == 2
    damaged = whole.replace(b"\r\n\r\nabc", b"\r\n\r\nabd")
    with pytest.raises(ValueError):
        list(arc.warc_records(gzip.compress(damaged)))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("change", [-30, -3, -1, 1, 2, 3, 30, 5000, 10 ** 9, None])
def test_a_wrong_header_costs_two_pages_at_most_and_no_bytes(version, change):
    pages = [(f"http://a.example/{i}", b"HTTP/1.1 200 OK\r\n\r\n<p>%d</p>\n<i>and a line 2003 x 5</i>\n" % i * 3) for i in range(1000)]
    whole = _arc(version, pages)
    at = whole.index(b"http://a.example/500 ")
    end = whole.index(b"\n", at)
    size = len(pages[500][1])
    # the damage is made up here: a wrong length, or a header line cut short
    line = whole[at:end - 12] if change is None else whole[at:end].removesuffix(b"%d" % size) + b"%d" % max(0, size + change)
    records = list(arc.arc_records("a", whole[:at] + line + whole[end:]))
    found = {uri: payload for _, kind, uri, _, _, _, payload, _ in records if kind == "response"}
    expected = {uri: content.split(b"\r\n\r\n", 1)[1] for uri, content in pages}
    assert len(found) >= 998 and found.items() <= expected.items()
    damaged = b"".join(r[6] for r in records if r[1] == "damaged")
    assert all(content in damaged for uri, content in pages if uri not in found)


def test_records_are_compressed_one_by_one(spark, tmp_path):
    big = bytes(17 << 20)  # its size doesn't fit three bytes
    records = arc.read_arc(spark.createDataFrame([("a", _arc(1, [("u", b"HTTP/1.1 200 OK\r\n\r\nabc"), ("v", big), ("w", b"x")]))],
                                                 "path string, content binary"))
    arc.write_warc(arc.mark_revisits(records), f"{tmp_path}/warc")
    rest, members = b"".join(part.read_bytes() for part in (tmp_path / "warc").glob("part-*")), []
    while rest:
        member = zlib.decompressobj(31)
        members.append(member.decompress(rest))
        assert member.eof
        rest = member.unused_data
    members = [m for m in members if m]
    assert len(members) == 4 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    about, = (m for m in members if b"WARC-Type: warcinfo" in m)
    assert b"WARC-Target-URI" not in about and b"format: WARC File Format 1.1\r\n" in about
    assert sorted(len(r.payload) for r in arc.read_warc(spark, f"{tmp_path}/warc").where("record_type <> 'warcinfo'").collect()) == [1, 3, len(big)]


def test_quality_model_learns_shape_and_interaction():
    rnd = np.random.default_rng(0)
    values = rnd.random((4000, len(quality.MEASURES)))
    good = ((values[:, 0] > 0.4) ^ (values[:, 1] > 0.5)).astype(float)  # no single measure tells
    model = quality.fit(values[:3000], good[:3000])
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.9
    assert quality.fit(values[:0], good[:0]).score(values[:2]).tolist() == [0.5, 0.5]
    assert len(set(quality.fit(values, np.ones(4000)).score(values))) == 1


def test_quality_measures_of_odd_texts():
    assert quality.measure(None) == quality.measure(b"") == quality.measure(b" \n\t") == (0.0,) * len(quality.MEASURES)
    shout = dict(zip(quality.MEASURES, quality.measure("BUY!! BUY!! NOW!!".encode())))
    assert shout["capitals"] == 1 and shout["repeated"] == pytest.approx(1 / 3) and shout["exclaims"] > 0.3


def test_held_out_quality(spark, sf001):
    """On held-out labels: good texts stay, most poor ones go. Labels, language and source are no inputs."""
    scored = jobs.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.3


URLS = {
    "https://A.b.COM/x": ("a.b.com", "/x", "com/", "allow"),
    "http://blog.example.com/en/1?q=/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
    "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://x.net/es/1#a": ("x.net", "/es/1", "net/es/", "block"),
    "http://com": ("com", "", None, "allow"),
    "http://notexample.net/en": ("notexample.net", "/en", None, "allow"),
    "no scheme.com/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "a\n://b.org?x://c/d": ("b.org", "", None, "allow"),
    "http://spam.org/pills/9": ("spam.org", "/pills/9", None, "block"),
}


def test_url_verdicts(spark):
    # made-up labels: pills on .org are unwanted, either alone is not
    labelled = [(f"http://h{i}.org/pills/{i}", True) for i in range(60)] + [(f"http://h{i}.org/news/{i}", False) for i in range(90)]
    labelled += [(f"http://h{i}.fr/pills/{i}", False) for i in range(90)] + [(None, True), ("http://x.org/pills", None)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string")
    rows = urls.judge_urls(pages, spark.createDataFrame(labelled, "url string, unwanted boolean")).collect()
    assert len(rows) == 2 * len(URLS)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(URLS.values()))


def test_url_rules_from_the_end_of_long_urls(spark):
    # made-up labels: all URLs share 30 words, and what comes after them decides
    start = "http://a.org/" + "/".join(f"dir{i}" for i in range(30))
    ends = {"?ad=pills": True, "?ad=news": False, "?x=casino&y=win": True, "?x=casino": False, "?y=win": False}
    labelled = [(f"{start}/{i}{end}", bad) for end, bad in ends.items() for i in range(40)]
    pages = spark.createDataFrame([(i, f"{start}/new{end}") for i, end in enumerate(ends)] + [(9, "http://b.org/pills")],
                                  "page_id long, url string")
    rows = urls.judge_urls(pages, spark.createDataFrame(labelled, "url string, unwanted boolean")).collect()
    expected = {i: "block" if bad else "allow" for i, bad in enumerate(ends.values())}
    assert {r.page_id: r.verdict for r in rows} == expected | {9: "block"}


def test_url_rules_need_labels(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a")], "page_id long, url string")
    none = spark.createDataFrame([], "url string, unwanted boolean")
    assert urls.judge_urls(pages, none).collect()[0].verdict == "allow"
