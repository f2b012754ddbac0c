"""Remove passages that an earlier document already has, word for word.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash. A window is
a repeat if the same one starts in a document with a smaller key. Repeated
windows of a document merge into maximal intervals, which are cut out.

Windows that follow each other nearly always share their smallest hash of
``ANCHOR`` words. They travel as one row under that hash: equal windows meet in
the same place, and a window costs eight bytes instead of a row. Windows that
repeat within one task's chunk are settled there, so a passage that very many
documents share is counted once per chunk, not once per document.

A short phrase that many documents share, such as a cookie notice, can be the
smallest hash of very many different windows. A first pass counts the windows of
each such hash; crowded ones are split by the windows' own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.text import packed, unpacked
from chatpulse.sources.sinks import land

WINDOW = 50
ANCHOR = 8
CHUNK_WORDS = 400_000
CROWD = 1 << 18  # windows under one anchor from which on they are split
MOST_CROWDS = 1_000_000  # the largest ones; each one left out holds less than a millionth of all windows

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LAST = (1 << 63) - 1  # the key of rows without one

_WINDOWS = "anchor long, doc long, mark long, start int, stop int, hashes binary"
_SPANS = "doc long, mark long, start int, stop int"


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    both = (np.full(count, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    first = np.ones(1, np.uint64)
    return tuple(np.multiply.accumulate(np.concatenate([first, b[1:]])) for b in both)


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of each run of ``size`` word hashes."""
    powers, inverse = _powers(1 << max(1, len(words)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * inverse[:len(words)])])
    found = (sums[size:] - sums[:-size]) * powers[:max(0, len(words) - size + 1)]
    found ^= found >> np.uint64(32)  # low bits of a product know little of high ones
    return found * np.uint64(0xD6E8FEB86659FD93)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values."""
    reach = 1
    while 2 * reach <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - size + reach], values[size - reach:]) if size > reach else values


def repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows have a hash that also belongs to a smaller document."""
    order = np.lexsort((docs, hashes))
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.repeat(docs[order[starts]], np.diff(np.append(starts, len(order))))
    found = np.empty(len(order), bool)
    found[order] = docs[order] > least
    return found


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one index of runs in which no column changes; the last column counts up."""
    size = len(columns[-1])
    new = np.diff(columns[-1], prepend=-5) != 1
    for column in columns[:-1]:
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], size)[:len(starts)]


def split_crowds(anchors: np.ndarray, hashes: np.ndarray, crowds: pd.Series) -> np.ndarray:
    """``anchors``, those in the index of ``crowds`` split into as many as it says, by the windows' hashes."""
    parts = crowds.reindex(anchors, fill_value=1).to_numpy(np.uint64)
    return anchors ^ (hashes % parts * np.uint64(_BASE)).view(np.int64)


def chunk_windows(texts: list[list[bytes]], docs: list[int], marks: list[int], crowds: pd.Series | None = None) -> pd.DataFrame:
    """Rows of ``_WINDOWS`` for some documents, given as words.

    A row without hashes says that its windows are repeats of another document here.
    """
    docs, marks, lengths = np.array(docs), np.array(marks), np.array([len(t) for t in texts])
    words = np.fromiter((xxhash.xxh64_intdigest(w) for t in texts for w in t), np.uint64, lengths.sum())
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(words)) - np.repeat(lengths.cumsum() - lengths, lengths)
    hashes = rolling_hashes(words, WINDOW)
    anchors = sliding_least(rolling_hashes(words, ANCHOR), WINDOW - ANCHOR + 1).view(np.int64)
    whole = owner[:len(hashes)] == owner[WINDOW - 1:]  # windows don't reach into the next document
    hashes, anchors, owner, place = (x[:len(whole)][whole] for x in (hashes, anchors, owner, place))
    if crowds is not None and len(crowds):
        anchors = split_crowds(anchors, hashes, crowds)
    settled = repeats(hashes, docs[owner])
    # settled windows need no meeting place: they travel as one row per passage, spread by document
    anchors = np.where(settled, (docs.astype(np.uint64) * np.uint64(_BASE)).view(np.int64)[owner], anchors)
    starts, stops = _runs(anchors, owner, settled, place)
    raw, owner, settled = hashes.tobytes(), owner[starts], settled[starts]
    return pd.DataFrame({
        "anchor": anchors[starts],
        "doc": docs[owner], "mark": marks[owner], "start": place[starts].astype(np.int32),
        "stop": (place[starts] + stops - starts).astype(np.int32),
        "hashes": [None if done else raw[8 * a:8 * b] for a, b, done in zip(starts, stops, settled)]})


def _cut_into_windows(batches: Iterator[pd.DataFrame], crowds: pd.Series | None = None) -> Iterator[pd.DataFrame]:
    texts, docs, marks, size = [], [], [], 0
    for batch in batches:
        for doc, mark, text in zip(batch["doc"], batch["mark"], batch["text"]):
            words = (text or b"").split()
            if len(words) < WINDOW:
                continue
            texts.append(words)
            docs.append(doc)
            marks.append(mark)
            size += len(words)
            if size >= CHUNK_WORDS:
                yield chunk_windows(texts, docs, marks, crowds)
                texts, docs, marks, size = [], [], [], 0
    if texts:
        yield chunk_windows(texts, docs, marks, crowds)


def _find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated windows, from rows in order of their anchor and document.

    Of the last anchor's windows, the hashes and their least documents stay for the next batch.
    No later batch can bring a smaller document, so what was judged stays right.
    """
    columns = [c.split()[0] for c in _SPANS.split(", ")]
    last, known, first = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        done = batch["hashes"].isna()
        yield batch.loc[done, columns]
        batch = batch[~done]
        if batch.empty:
            continue
        counts = (batch["stop"] - batch["start"]).to_numpy()
        row = np.repeat(np.arange(len(batch)), counts)
        place = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts) + batch["start"].to_numpy()[row]
        anchors, docs = batch["anchor"].to_numpy(), batch["doc"].to_numpy()[row]
        if anchors[0] != last:
            known, first = known[:0], first[:0]
        hashes = np.concatenate([known, np.frombuffer(b"".join(batch["hashes"]), np.uint64)])
        owners = np.concatenate([first, docs])
        found = repeats(hashes, owners)
        starts, stops = _runs(row, found[len(known):], place)
        hit = found[len(known):][starts]
        starts, stops = starts[hit], stops[hit]
        yield pd.DataFrame({"doc": docs[starts], "mark": batch["mark"].to_numpy()[row[starts]],
                            "start": place[starts], "stop": place[starts] + stops - starts})
        again = np.concatenate([np.full(len(known), anchors[0] == anchors[-1]), (anchors == anchors[-1])[row]])
        again &= ~found  # what is left belongs to the least document
        known, at = np.unique(hashes[again], return_index=True)
        last, first = anchors[-1], owners[again][at]


def _kept_words(text: bytes | None, spans: np.ndarray | None) -> tuple[int, int, list[bytes]]:
    """Number of words, number removed, and the words left, for spans of repeated window starts."""
    words = (text or b"").split()
    removed = np.zeros(len(words), bool)
    for span in spans if spans is not None else ():
        removed[span["start"]:span["stop"] + WINDOW - 1] = True
    kept = [w for w, gone in zip(words, removed) if not gone] if removed.any() else words
    return len(words), len(words) - len(kept), kept


def spread_windows(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Rows of ``_WINDOWS`` for ``texts`` (doc, mark, text), with no more than about ``crowd`` windows to an anchor."""
    met = texts.mapInPandas(_cut_into_windows, _WINDOWS).where("hashes IS NOT NULL")
    counts = met.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("n")).where(F.col("n") > crowd)
    largest = counts.orderBy(F.desc("n"), "anchor").limit(MOST_CROWDS).toPandas()
    crowds = pd.Series((4 * largest["n"] // crowd).to_numpy(np.int64), index=largest["anchor"].to_numpy(np.int64))
    return texts.mapInPandas(lambda batches: _cut_into_windows(batches, crowds), _WINDOWS)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, joined by one blank.

    Words are runs without ASCII white space, compared exactly. Windows are
    judged on the input, not on what is left of it. Null, empty and short texts
    lose nothing. Keys are integers; null counts as greatest. Rows with equal
    keys don't remove each other's text. Columns with these names are replaced.
    An empty table gives an empty one. ``crowd`` only changes how windows are spread.
    """
    rows = docs.select(packed(docs, "input"), F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"),
                       F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text"))
    windows = spread_windows(rows.select("doc", "mark", "text"), crowd)
    spans = windows.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInPandas(_find_repeats, _SPANS)
    spans = land(spans.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeat-spans")

    @F.pandas_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        kept = [_kept_words(t, s) for t, s in zip(texts, found)]
        return pd.DataFrame({"n_words": [k[0] for k in kept], "n_removed": [k[1] for k in kept],
                             "kept_text": [b" ".join(k[2]).decode() for k in kept]})

    joined = rows.join(spans, ["doc", "mark"], "left").select("input", cut("text", "spans").alias("cut"))
    return unpacked(joined.select("input", "cut.*"), ["n_words", "n_removed", "kept_text"], "input")
