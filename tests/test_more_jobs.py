import datetime as dt
import os

import pytest

from chatpulse.operators import community as C
from chatpulse.plans import scoring_jobs

import topic_rules as ref
from test_store_and_replies import reply_rules


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _lex(spark, base):
    return [tuple(r) for r in spark.read.parquet(f"{base}/lexicon.parquet")
            .select("term", "task", "label", "weight", "rank").collect()]


def test_raw_feed_channel_sentiment(spark, base):
    lex_rows = _lex(spark, base)
    items = {}
    for r in spark.read.parquet(f"{base}/chat_raw.parquet").collect():
        if r.message_type in ("text_message", "paid_message") and r.message_id is not None:
            key = (r.landed_at, r.message is not None, r.message or "", r.feed_channel is not None, r.feed_channel or "")
            if r.message_id not in items or key < items[r.message_id][0]:
                items[r.message_id] = (key, r.message, r.feed_channel)
    counts = {}
    for _k, msg, chan in items.values():
        sent = "unknown" if not msg else ref.SPANISH[ref.brute_force(msg, lex_rows)[0]]
        counts[(chan, sent)] = counts.get((chan, sent), 0) + 1
    got = scoring_jobs.raw_feed_channel_sentiment(spark, base).collect()
    assert {(r.feed_channel, r.sentimiento): r.n for r in got} == counts
    totals = {}
    for r in got:
        totals[r.feed_channel] = totals.get(r.feed_channel, 0) + r.share
    assert all(abs(t - 1) < 1e-9 for t in totals.values())


def test_reply_lexicon_agreement(spark, base):
    lex_rows = _lex(spark, base)
    groups = {}
    for r in spark.read.parquet(f"{base}/model_replies.parquet").collect():
        groups.setdefault(r.message_id, []).append(r.asDict())
    expected = {}
    for g in groups.values():
        status, sent, _err = reply_rules(g)
        chosen = max(g, key=lambda r: (r["replied_at"], r["http_status"] is not None, r["http_status"] or 0,
                                       r["body"] is not None, r["body"] or ""))
        ok, obj = ref.parse(chosen["body"])
        if status != "ok" or not (ok and isinstance(obj, dict) and isinstance(obj.get("sentimiento"), str)):
            continue
        text = chosen["texto"]
        lexicon = "unknown" if not text else ref.SPANISH[ref.brute_force(text, lex_rows)[0]]
        expected[(sent, lexicon)] = expected.get((sent, lexicon), 0) + 1
    got = {(r.endpoint, r.lexicon): r.n for r in scoring_jobs.model_reply_lexicon_agreement(spark, base).collect()}
    assert got == expected


def test_session_gap_boundary(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0)
    times = [t0, t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=60, milliseconds=1),
             t0 + dt.timedelta(minutes=90, milliseconds=2), t0 + dt.timedelta(hours=5)]
    cross = [t0 + dt.timedelta(minutes=50), t0 + dt.timedelta(minutes=80), t0 + dt.timedelta(minutes=105),
             t0 + dt.timedelta(minutes=136)]
    rows = ([("a", "c1" if i % 2 else "c2", t) for i, t in enumerate(times)] + [(None, "c1", t0)]
            + [("b", "c3", t) for t in cross])
    df = spark.createDataFrame(rows, "autor_id string, nombre_canal string, event_time timestamp")
    out = C.author_chat_sessions(spark, df).collect()
    assert sorted((r.session_start, r.session_end, r.messages) for r in out if r.autor_id == "b") == [
        (cross[0], cross[2], 3), (cross[3], cross[3], 1)]
    got = sorted((r.session_start, r.session_end, r.messages, r.channels) for r in out if r.autor_id == "a")
    assert got == [(times[0], times[2], 3, 2), (times[3], times[3], 1, 1), (times[4], times[4], 1, 1),
                   (times[5], times[5], 1, 1)]


def test_lexicon_coverage(spark, base):
    import regex
    lex_rows = _lex(spark, base)
    norm = {(t.strip().lower(), task) for t, task, *_ in lex_rows}
    first = {}
    rows = spark.read.parquet(f"{base}/chat_topic.parquet").collect()
    for r in sorted(rows, key=lambda r: (r.topic_partition, r.topic_offset)):
        c, ts, obj = ref.check(r.value)
        if c == "ok" and isinstance(obj.get("message_id"), str) and obj["message_id"] not in first:
            text = obj["texto"] if isinstance(obj["texto"], str) else ref.json.dumps(obj["texto"])
            day = dt.datetime.fromtimestamp(ts // 1000 / 1000, dt.timezone.utc).date()
            chan = obj.get("nombre_canal") if isinstance(obj.get("nombre_canal"), str) else None
            first[obj["message_id"]] = (chan, day, set(regex.findall(r"\p{L}+", text.lower())))
    expected = {}
    for chan, day, toks in first.values():
        hit = {task for t, task in norm if t in toks}
        m, e, i, p, a = expected.get((chan, day), (0, 0, 0, 0, 0))
        expected[(chan, day)] = (m + 1, e + ("emotion" in hit), i + ("irony" in hit), p + ("polarity" in hit),
                                 a + bool(hit))
    got = {(r.nombre_canal, r.event_date): (r.messages, r.emotion_hits, r.irony_hits, r.polarity_hits, r.any_hits)
           for r in scoring_jobs.lexicon_coverage(spark, base).collect()}
    assert got == expected


def test_author_sentiment_shift(spark, base):
    from chatpulse.operators import store as S
    from chatpulse.plans import dashboards
    rows = S.current_store(spark.read.parquet(f"{base}/processed_feed.parquet"),
                           ["autor_id", "event_time", "sentimiento"]).collect()
    weeks = {}
    for r in rows:
        if r.autor_id is None:
            continue
        day = r.event_time.date()
        monday = day - dt.timedelta(days=day.weekday())
        weeks.setdefault(r.autor_id, {}).setdefault(monday, []).append(r.sentimiento)
    expected = {}
    for author, by_week in weeks.items():
        prev = None
        for week in sorted(by_week):
            labels = [x for x in by_week[week] if x is not None]
            counts = {x: labels.count(x) for x in set(labels)}
            dom = min(counts, key=lambda x: (-counts[x], x)) if counts else None
            expected[(author, week)] = (len(by_week[week]), dom, prev, None if prev is None else dom != prev)
            prev = dom
    got = {(r.autor_id, r.week_start): (r.messages, r.dominant_label, r.prev_label, r.changed)
           for r in dashboards.author_sentiment_shift(spark, base).collect()}
    assert got == expected


def test_sessions_with_a_hot_author(spark):
    import random
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    # made-up activity: a bot writes a third of all rows with irregular gaps over two days
    minute = 0.0
    for _ in range(1500):
        minute += rng.choice([0.5, 3, 12, 29, 30, 31, 45, 90])
        rows.append(("bot", f"c{rng.randrange(4)}", t0 + dt.timedelta(minutes=minute)))
    for i in range(3000):
        rows.append((f"u{i % 300}", f"c{rng.randrange(9)}", t0 + dt.timedelta(minutes=rng.randrange(0, 2880))))
    df = spark.createDataFrame(rows, "autor_id string, nombre_canal string, event_time timestamp").repartition(13)
    expected = {}
    by_author = {}
    for a, c, t in rows:
        by_author.setdefault(a, []).append((t, c))
    for a, evs in by_author.items():
        evs.sort()
        start, last, n, chans = evs[0][0], evs[0][0], 0, set()
        for t, c in evs:
            if t - last > dt.timedelta(minutes=30):
                expected[(a, start)] = (last, n, len(chans))
                start, n, chans = t, 0, set()
            last, n = t, n + 1
            chans.add(c)
        expected[(a, start)] = (last, n, len(chans))
    got = {(r.autor_id, r.session_start): (r.session_end, r.messages, r.channels)
           for r in C.author_chat_sessions(spark, df).collect()}
    assert got == expected


def test_top_n_with_a_hot_channel(spark):
    import random
    from pyspark.sql import functions as F
    from chatpulse.operators.metrics import top_n_per_group
    rng = random.Random(3)
    # made-up counts: one channel with 5000 candidates (many tied), two small ones
    rows = [("hot", f"a{i:05d}", rng.randrange(1, 40)) for i in range(5000)]
    rows += [(ch, f"b{i}", rng.randrange(1, 5)) for ch in ("x", "y") for i in range(7)]
    df = spark.createDataFrame(rows, "ch string, who string, n long").repartition(9)
    got = {(r.ch, r.rank): (r.who, r.n) for r in
           top_n_per_group(df, "ch", [F.col("n").desc(), F.col("who")], 10).collect()}
    expected = {}
    for ch in ("hot", "x", "y"):
        ranked = sorted((r for r in rows if r[0] == ch), key=lambda r: (-r[2], r[1]))[:10]
        for i, r in enumerate(ranked, 1):
            expected[(ch, i)] = (r[1], r[2])
    assert got == expected
