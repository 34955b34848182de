"""Plain forms of the corpus operators' definitions: slow, one document at a time."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def repeated_passages(rows: list[tuple], size: int) -> dict:
    """``key -> (words, removed words, kept text)``, for rows with different keys."""
    words = {key: WORD.findall(text or "") for key, text in rows}
    first: dict = {}
    for key, ws in words.items():
        for i in range(len(ws) - size + 1):
            window = tuple(ws[i : i + size])
            first[window] = min(key, first.get(window, key))
    out = {}
    for key, ws in words.items():
        gone = {j for i in range(len(ws) - size + 1) if first[tuple(ws[i : i + size])] < key for j in range(i, i + size)}
        out[key] = (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    return out


def shingle_set(text: str | None, size: int) -> set:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_duplicates(rows: list[tuple], size: int, percent: int) -> dict:
    """``key -> (set size, smallest linked key)``, for rows with different keys."""
    sets = {key: shingle_set(text, size) for key, text in rows}
    holders = defaultdict(set)
    for key, s in sets.items():
        for gram in s:
            holders[gram].add(key)
    label = {key: key for key in sets}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for key, s in sets.items():
        shared = defaultdict(int)
        for gram in s:
            for other in holders[gram]:
                shared[other] += 1
        for other, n in shared.items():
            if other != key and 100 * n >= percent * (len(s) + len(sets[other]) - n):
                a, b = sorted((root(key), root(other)))
                label[b] = a
    return {key: (len(s), root(key)) for key, s in sets.items()}


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Words, their characters, symbols, repeated lines, words in repeated runs of three, and whether it fails."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def benchmark_hits(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    """Words, words inside windows of items, and the items found."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        iw = split(item_text)
        windows = {tuple(iw[i : i + size]) for i in range(max(1, len(iw) - size + 1))} if iw else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i] == window[0] and tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def pattern_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind (email, ip, card, phone) and end of every pattern match that passes its check."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(patterns) for m in re.finditer(p, text or "") if good(m[0]))


def source_divergence(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    """``(lang, source, part, item, value, rank)`` for rows of ``(lang, source, text)``."""
    words, holders, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        words[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    for lang, docs in holders.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        sources = {s: c for (of, s), c in words.items() if of == lang}

        def prices(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole = prices(sum(sources.values(), Counter()))
        of = {s: prices(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(o, sum(abs(of[s][t] - of[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, of[s][t] - whole[t]) for t in kept if sources[s][t] and of[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return out


def search(rows: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    """``(query, rank, key, score)`` for rows of ``(key, text)``."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    docs = [(key, Counter(terms(text))) for key, text in rows if key is not None and terms(text)]
    count, words = len(docs), sum(sum(c.values()) for _, c in docs)
    asked, out = defaultdict(set), []
    for query, text in queries:
        if query is not None:
            asked[query].update(terms(text))
    for query, wanted in asked.items():
        scores = []
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in c for _, c in docs) + 1))) for t in wanted}
        for key, held in docs:
            factor = 100 - 90 + 90 * sum(held.values()) * count // words
            scores.append((-sum(weight[t] * (10**9 * held[t] // (1000 * held[t] + 8 * factor)) for t in wanted if held[t]), key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return out
