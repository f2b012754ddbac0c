"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter
item is one window. The search looks at the last two words of each possible
window. A shift table says how far the next window that could match lies ahead,
so most positions are skipped. Where the shift is zero, the pair of words
selects the windows that end in it, their first word narrows them down, and a
direct comparison confirms an occurrence.

The windows travel to the tasks in blocks of at most ``BLOCK`` rows. A larger
benchmark takes several passes, so memory does not grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.text import packed, unpacked
from chatpulse.operators.ordered import row_index
from chatpulse.sources.sinks import land

WINDOW = 10
BLOCK = 250_000

# A-Z become lower case; other ASCII characters but digits and a-z become blanks; the rest of UTF-8 stays.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, a-z (A-Z lower-cased) and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternTable:
    """Wu-Manber tables for windows that all have ``length`` words."""

    def __init__(self, length: int):
        self.length, self.pair = length, min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.endings: dict[tuple, dict[bytes, list[tuple[list[bytes], set]]]] = {}

    def add(self, window: list[bytes], items: set) -> None:
        for end in range(self.pair, self.length + 1):
            block, ahead = tuple(window[end - self.pair:end]), self.length - end
            self.shifts[block] = min(ahead, self.shifts.get(block, ahead))
        self.endings.setdefault(tuple(window[-self.pair:]), {}).setdefault(window[0], []).append((window, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(first position, items) of each occurrence, from left to right."""
        length, pair, shifts = self.length, self.pair, self.shifts
        far, end, total = length - pair + 1, length, len(words)
        while end <= total:
            block = tuple(words[end - pair:end])
            shift = shifts.get(block, far)
            if shift:
                end += shift
                continue
            start = end - length
            for window, items in self.endings[block].get(words[start], ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def build_tables(rows: list[tuple[bytes, str | None]]) -> list[PatternTable]:
    """One table for each length among ``rows`` of (words joined by blanks, item)."""
    items: dict[bytes, set] = {}
    for window, item in rows:
        items.setdefault(window, set()).update([] if item is None else [item])
    tables: dict[int, PatternTable] = {}
    for window, found in items.items():
        words = window.split()
        tables.setdefault(len(words), PatternTable(len(words))).add(words, found)
    return list(tables.values())


def occurrences(tables: list[PatternTable], words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
    """Spans (start, end) of the occurring windows, and the items they come from."""
    spans, items = [], set()
    for table in tables:
        for start, found in table.search(words):
            spans.append((start, start + table.length))
            items |= found
    return spans, items


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans as one, flat: start, end, start, end..."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Rows (window, item): each different window of each item, its words joined by blanks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["item"], batch["text"]):
                words = words_of(content)
                windows = {b" ".join(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} - {b""}
                yield pd.DataFrame({"window": list(windows), "item": [name] * len(windows)}, dtype=object)

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(cut, "window binary, item string").distinct()


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", block: int = BLOCK) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (start, end, start, end... of words inside benchmark windows)
    and ``items`` (sorted ids, as strings, of the items with occurring windows).

    Null and empty texts have no words. Items without words match nothing.
    Items with a null id mark text but are not listed. An empty benchmark
    leaves all documents clean. Columns with these names are replaced.
    """
    windows = row_index(benchmark_windows(benchmark, item, item_text), ["window", "item"], "place")
    windows = land(windows, "benchmark-windows")
    blocks = -(-windows.count() // block)
    rows = docs.select(packed(docs), F.col(text).cast("binary").alias("content"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for n in range(max(1, blocks)):
        part = windows.where((F.col("place") >= n * block) & (F.col("place") < (n + 1) * block))
        found = _searcher([(bytes(r.window), r.item) for r in part.select("window", "item").collect()])
        rows = rows.select("doc", "content", found("content", "spans", "items").alias("found")).select(
            "doc", "content", "found.*")
        if n + 1 < blocks:
            rows = land(rows, "benchmark-pass")
    return unpacked(rows, ["n_words", "spans", "items"])


def _searcher(patterns: list[tuple[bytes, str | None]]):
    """A column function that searches one block of windows and adds to what earlier blocks found."""

    @F.pandas_udf("struct<n_words: long, spans: array<int>, items: array<string>>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = build_tables(patterns)
        for texts, earlier, known in batches:
            found = []
            for content, before, names in zip(texts, earlier, known):
                words = words_of(content)
                spans, items = occurrences(tables, words)
                spans += zip(before[::2], before[1::2])
                found.append((len(words), merged(spans), sorted(items.union(names))))
            yield pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return search
