"""Python scoring backends run on the executors: pretrained text classifiers and
a remote analysis endpoint.

Both run inside iterator pandas UDFs, so each Python worker loads a model (or
opens an HTTP session) once and scores Arrow batches of texts. The cascade is
applied with row masks inside one UDF: a ``when`` around a Python UDF does
not stop Spark from calling it on every row, so the short circuit has to
happen here — irony only sees texts whose emotion is ``others``, polarity only
those that are also not ironic.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextModel = Callable[[list[str]], list[str]]

CASCADE_TYPE = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("error", T.StringType()),
])

PIECE_TOKENS, PIECE_OVERLAP = 512, 64

_LOADED: dict[str, TextModel] = {}


def onnx_text_classifier(folder: str) -> TextModel:
    """A sequence classifier exported to ONNX: ``model.onnx``, ``tokenizer.json`` and
    ``config.json`` (with ``id2label``) in ``folder``. Loaded once per Python worker.

    Long texts are scored in overlapping pieces; the mean of their scores decides."""
    if folder in _LOADED:
        return _LOADED[folder]
    import onnxruntime
    from tokenizers import Tokenizer

    session = onnxruntime.InferenceSession(os.path.join(folder, "model.onnx"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
    tokenizer.enable_truncation(PIECE_TOKENS, stride=PIECE_OVERLAP)
    tokenizer.enable_padding()
    with open(os.path.join(folder, "config.json"), encoding="utf-8") as fh:
        id2label = {int(k): v for k, v in json.load(fh)["id2label"].items()}
    inputs = {i.name for i in session.get_inputs()}

    def predict(texts: list[str]) -> list[str]:
        pieces = [[e, *e.overflowing] for e in tokenizer.encode_batch(texts)]
        enc = [e for piece in pieces for e in piece]
        feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
        if "token_type_ids" in inputs:
            feed["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        logits = session.run(None, {k: v for k, v in feed.items() if k in inputs})[0]
        starts = np.cumsum([0, *map(len, pieces)])[:-1]
        means = np.add.reduceat(logits, starts) / np.array([[len(p)] for p in pieces])
        return [id2label[int(i)] for i in means.argmax(axis=1)]

    _LOADED[folder] = predict
    return predict


def _score_safely(model: TextModel, texts: list[str]) -> tuple[list[str | None], list[str | None]]:
    """Score a batch; if the batch fails, retry row by row so only the bad rows fail."""
    try:
        return list(model(texts)), [None] * len(texts)
    except Exception:  # a failing batch is retried row by row below
        labels, errors = [], []
        for t in texts:
            try:
                labels.append(model([t])[0])
                errors.append(None)
            except Exception as exc:  # the row degrades with the model's error
                labels.append(None)
                errors.append(f"HTTP error: 500 ({type(exc).__name__})")
        return labels, errors


def cascade_udf(load_models: Callable[[], tuple[TextModel, TextModel, TextModel]]):
    """Iterator pandas UDF: text -> struct<label, stage, error> by the emotion/irony/polarity cascade.

    ``load_models`` runs once per Python worker and returns the three models.
    Null or empty texts are not scored (label and stage null).
    """
    @F.pandas_udf(CASCADE_TYPE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        emotion, irony, polarity = load_models()
        for texts in batches:
            n = len(texts)
            label = np.full(n, None, dtype=object)
            stage = np.full(n, None, dtype=object)
            error = np.full(n, None, dtype=object)
            todo = np.flatnonzero(texts.notna().values & (texts.fillna("").values != ""))
            for name, model, keep_going in (("emotion", emotion, "others"), ("irony", irony, "not ironic"),
                                            ("polarity", polarity, None)):
                if len(todo) == 0:
                    break
                got, errs = _score_safely(model, [texts.iat[i] for i in todo])
                nxt = []
                for i, lab, err in zip(todo, got, errs):
                    if err is not None:
                        error[i] = err
                    elif keep_going is not None and lab == keep_going:
                        nxt.append(i)
                    elif lab in (None, ""):
                        error[i] = "HTTP error: 500"
                    else:
                        label[i], stage[i] = lab, name
                todo = np.array(nxt, dtype=np.int64)
            yield pd.DataFrame({"label": label, "stage": stage, "error": error})

    return score.asNondeterministic()  # else a filter on the result could run the models twice


def lexicon_text_models(emotion: dict, irony: frozenset, polarity: dict):
    """The offline lexicon as Python text models (same rules as the JVM cascade).

    A stand-in backend for machines without pretrained weights; it lets the
    Python path be checked against the JVM path row for row.
    """
    import regex

    word = regex.compile(r"\p{L}+")

    def toks(t: str) -> set[str]:
        return set(word.findall(t.lower()))

    def emo(texts):
        out = []
        for t in texts:
            hits = [emotion[w] for w in toks(t) if w in emotion]
            out.append(min(hits)[1] if hits else "others")
        return out

    def iro(texts):
        return ["ironic" if toks(t) & irony else "not ironic" for t in texts]

    def pol(texts):
        out = []
        for t in texts:
            s = sum(polarity.get(w, 0) for w in toks(t))
            out.append("POS" if s > 0 else "NEG" if s < 0 else "NEU")
        return out

    return emo, iro, pol


# --- remote analysis endpoint -------------------------------------------------

REPLY_TYPE = T.StructType([
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
])


def remote_udf(url: str, timeout: float = 5.0, session_factory: Callable | None = None):
    """Iterator pandas UDF posting ``{"texto": t}`` to ``url``: one HTTP session per task,
    ``timeout`` seconds per request, no retry. Returns struct<http_status, body, transport_error>."""

    @F.pandas_udf(REPLY_TYPE)
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if session_factory is None:
            from chatpulse.operators.endpoint import EndpointSession
            session = EndpointSession(url)
        else:
            session = session_factory()
        try:
            for texts in batches:
                status, body, err = [], [], []
                for t in texts:
                    try:
                        reply = session.post(url, data=json.dumps({"texto": t}), timeout=timeout)
                        status.append(int(reply.status_code))
                        body.append(reply.text)
                        err.append(None)
                    except Exception as exc:  # transport failure: the row is kept as degraded
                        status.append(None)
                        body.append(None)
                        err.append(str(exc))
                yield pd.DataFrame({"http_status": pd.array(status, dtype="Int32"), "body": body,
                                    "transport_error": err})
        finally:
            session.close()

    return call.asNondeterministic()  # else a filter on the result could send each request twice
