import os

import pytest
import regex
from pyspark.sql import functions as F

from chatpulse.operators import models as MD
from chatpulse.operators.lexicon import InlineLexicon, Scorer, cascade_by_join
from chatpulse.plans import model_jobs, scoring_jobs

# odd texts made up for the test: case, accents (composed and decomposed), emoji, blanks, digits
ODD = ["Hola", "HOLA rabia", "rábia", "rábia", "¡¡hola!!", "claro que sí", "claro bien", "bien bien mal",
       "fatal", "   ", "", "😀🎉", "hola123rabia", "mal fatal bien", "bien", "nada", "claro rabia",
       "ho​la", "RABIA claro bien"]


def brute_force(text, lex_rows):
    """Reference cascade written directly from the rules."""
    terms = {}
    for term, task, label, weight, rank in lex_rows:
        terms.setdefault((term.strip().lower(), task, label, weight, rank), True)
    toks = set(regex.findall(r"\p{L}+", text.lower()))
    emo = sorted((rank, label) for (t, task, label, w, rank) in terms if task == "emotion" and t in toks)
    if emo:
        return emo[0][1], "emotion"
    if any(task == "irony" and t in toks for (t, task, _l, _w, _r) in terms):
        return "ironic", "irony"
    score = sum(w for (t, task, _l, w, _r) in terms if task == "polarity" and t in toks)
    return ("POS" if score > 0 else "NEG" if score < 0 else "NEU"), "polarity"


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t in ODD], "texto string")


def test_inline_matches_brute_force(spark, texts, joy_lexicon):
    lex_rows = [tuple(r) for r in joy_lexicon.collect()]
    out = Scorer(joy_lexicon).with_cascade(texts, "texto", ["texto"]).collect()
    for r in out:
        assert (r.label, r.stage) == brute_force(r.texto, lex_rows), r.texto
        assert r.sentimiento_scored == {"joy": "alegría", "anger": "enojo", "ironic": "irónico", "POS": "positivo",
                                        "NEG": "negativo", "NEU": "neutral"}[r.label]


def test_join_path_matches_inline(spark, texts, joy_lexicon):
    inline = {r.texto: (r.label, r.stage) for r in Scorer(joy_lexicon).with_cascade(texts, "texto", ["texto"]).collect()}
    joined = {r.texto: (r.label, r.stage) for r in cascade_by_join(texts, ["texto"], "texto", joy_lexicon).collect()}
    assert joined == inline
    forced = Scorer(joy_lexicon, max_inline_terms=1)
    assert forced.inline is None
    via_scorer = {r.texto: (r.label, r.stage) for r in forced.with_cascade(texts, "texto", ["texto"]).collect()}
    assert via_scorer == inline


def test_python_backend_matches_jvm(spark, texts, joy_lexicon):
    lex = InlineLexicon.load(joy_lexicon)
    udf = MD.cascade_udf(lambda: MD.lexicon_text_models(lex.emotion, lex.irony, lex.polarity))
    py = {r.texto: (r.c.label, r.c.stage) for r in texts.select("texto", udf(F.col("texto")).alias("c")).collect()}
    jvm = {r.texto: (r.label, r.stage) for r in Scorer(joy_lexicon).with_cascade(texts, "texto", ["texto"]).collect()}
    for t in ODD:
        if t == "":
            assert py[t] == (None, None)
        else:
            assert py[t] == jvm[t], t


def test_models_see_only_undecided(spark, texts):
    calls = {"emotion": 0, "irony": 0, "polarity": 0}

    def load():
        def emo(ts):
            calls["emotion"] += len(ts)
            return ["joy" if "hola" in t.lower() else "others" for t in ts]

        def iro(ts):
            calls["irony"] += len(ts)
            return ["ironic" if "claro" in t else "not ironic" for t in ts]

        def pol(ts):
            calls["polarity"] += len(ts)
            return ["NEU" for _ in ts]
        return emo, iro, pol

    # run the UDF body directly on one batch to count model calls
    import pandas as pd
    fn = MD.cascade_udf(load).func
    out = next(fn(iter([pd.Series(ODD)])))
    non_empty = [t for t in ODD if t]
    undecided = [t for t in non_empty if "hola" not in t.lower()]
    assert calls["emotion"] == len(non_empty)
    assert calls["irony"] == len(undecided)
    assert calls["polarity"] == len([t for t in undecided if "claro" not in t])
    assert out["label"].isna().sum() == 1


def test_lexicon_table_normalization(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    inline = InlineLexicon.load(lex)
    rows = [tuple(r) for r in lex.select("term", "task", "label", "weight", "rank").collect()]
    norm = {(t.strip().lower(), task, label, w, rank) for t, task, label, w, rank in rows}
    pol = {}
    for t, task, _l, w, _r in norm:
        if task == "polarity":
            pol[t] = pol.get(t, 0) + w
    assert inline.polarity == pol
    assert inline.irony == {t for t, task, *_ in norm if task == "irony"}


def test_annotation_texts_match_brute_force(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    lex_rows = [tuple(r) for r in lex.select("term", "task", "label", "weight", "rank").collect()]
    texts = spark.read.parquet(f"{sf001}/annotations.parquet").select("texto").where("texto is not null").distinct()
    for r in Scorer(lex).with_cascade(texts, "texto", ["texto"]).collect():
        if r.texto == "":
            assert r.label == "NEU"  # the raw cascade; jobs decide empty text before scoring
        else:
            assert (r.label, r.stage) == brute_force(r.texto, lex_rows), r.texto


@pytest.fixture(scope="module")
def large_lexicon(spark, sf001, tmp_path_factory):
    """The tables of ``sf001`` with 5,000 more lexicon terms, made up, that match no text."""
    folder = tmp_path_factory.mktemp("large")
    for name in ("annotations", "chat_topic", "processed_feed", "model_replies", "chat_raw"):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    more = spark.range(5000).selectExpr("concat('zz', translate(id, '0123456789', 'abcdefghij')) AS term", "'emotion' AS task",
                                        "'joy' AS label", "1 AS weight", "1 AS rank", "current_timestamp() AS added_at")
    lexicon.unionByName(more).write.parquet(f"{folder}/lexicon.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    scoring_jobs.classify_emotion, scoring_jobs.classify_irony, scoring_jobs.classify_polarity, scoring_jobs.classify_cascade,
    scoring_jobs.lexicon_cascade_accuracy, scoring_jobs.lexicon_coverage, model_jobs.transformer_cascade_score],
    ids=lambda job: job.__name__)
def test_a_large_lexicon_gives_the_same_labels(spark, sf001, large_lexicon, job):
    small, large = (sorted(map(str, job(spark, base).collect())) for base in (sf001, large_lexicon))
    assert small and large == small
