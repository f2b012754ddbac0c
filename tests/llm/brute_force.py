"""Plain statements of what the operators compute, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

BLANKS = "[\x20\x09-\x0D]"
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def contamination(docs: dict, items: list[tuple]) -> dict:
    """doc -> (words, words inside item windows, sorted ids of the items)."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = benchmark_words(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    out = {}
    for doc, text in docs.items():
        words, hit, found = benchmark_words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(n) for n in names if n is not None}
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def simhash(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict, max_bits: int) -> dict:
    """key -> least key reachable over links of at most ``max_bits`` differing bits."""
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def without_repeats(docs: dict, size: int) -> dict:
    """doc -> (words, removed words, kept words joined by blanks)."""
    texts = {doc: re.findall(f"{BLANKS.replace('[', '[^')}+", text or "") for doc, text in docs.items()}
    first: dict[tuple, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - size + 1):
            first.setdefault(tuple(texts[doc][i:i + size]), doc)
    out = {}
    for doc, words in texts.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < doc:
                gone.update(range(i, i + size))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc] = (len(words), len(gone), " ".join(kept))
    return out


def shingles(text: str | None, size: int) -> set:
    words = re.findall(f"{BLANKS.replace('[', '[^')}+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar_components(docs: dict, size: int, percent: int) -> dict:
    """key -> least key reachable over links between sets with enough in common."""
    sets = {k: shingles(text, size) for k, text in docs.items()}
    least, changed = {k: k for k in sets}, True
    links = [(a, b) for a in sets for b in sets
             if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if least[b] < least[a]:
                least[a], changed = least[b], True
    return least


def merkle(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves``, and for each leaf what stands before and after it on its way there."""
    at, paths = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for leaf, i in enumerate(at):
            run = leaves[i // 2 * 2:i // 2 * 2 + 2]
            paths[leaf].append(("".join(run[:i % 2]), "".join(run[i % 2 + 1:])))
            at[leaf] = i // 2
        leaves = [sha256("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0], paths


def divergence(docs: list[tuple], min_docs: int, top: int) -> set:
    """Rows (lang, source, part, item, value, rank) for documents (lang, source, text)."""
    term = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    found = [(lang or "", source or "", term.findall((text or "").translate(LOWER))) for lang, source, text in docs]
    out = set()
    for lang in {d[0] for d in found}:
        own = [d for d in found if d[0] == lang]
        seen = Counter(t for _, _, words in own for t in set(words))
        kept = [t for t, n in seen.items() if n >= min_docs]

        def shares(words):
            n = Counter(w for w in words if w in kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}, n

        usual, _ = shares([w for _, _, words in own for w in words])
        sources = {s: shares([w for _, x, words in own for w in words if x == s]) for s in {d[1] for d in own}}
        for s, (mine, n) in sources.items():
            pairs = [(-sum(abs(mine[t] - other[t]) for t in kept), o) for o, (other, _) in sources.items() if o != s]
            terms = [(usual[t] - mine[t], t) for t in kept if n[t] and mine[t] > usual[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out
