"""Find passages of benchmark questions and answers in a corpus.

All windows of the benchmark's words go into an Aho-Corasick automaton, which reads each
document once. A benchmark too large for one automaton gets several, each of bounded size,
and what they find in a document is put together. Both sides are reduced to lower-case words joined by single spaces; matches
are carried back to words and characters of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import stored

WINDOW = 13
# Characters of the windows in one automaton, which takes about 45 times as much memory.
PART_CHARS = 8_000_000

# Every byte but ASCII letters, digits and bytes above 127 separates words.
_WORD_BYTES = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_FOLD = bytes(ord(chr(c).lower()) if c < 128 and _WORD_BYTES[c] else c if c >= 128 else 32 for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

RUNS = "array<struct<first:int,stop:int>>"
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def normalized_words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text``: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode("utf-8").translate(_FOLD).split() if text else []


def _padded(words: list[bytes]) -> str:
    # One character per byte; the spaces keep matches to whole words.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def benchmark_windows(items: Iterable[tuple[str, str | None]], window: int = WINDOW, part_chars: int = PART_CHARS) -> Iterator[dict[str, tuple[int, list[str]]]]:
    """Each window of ``window`` words with its length in words and the items that hold it.

    An item with fewer words is one window; one without words has none. A new part begins
    once one holds ``part_chars`` characters; a window may be in several. There is at least
    one part.
    """
    found: dict[str, tuple[int, list[str]]] = {}
    chars = 0
    for item, text in items:
        words = normalized_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            if chars >= part_chars:
                yield found
                found, chars = {}, 0
            piece = words[i : i + window]
            padded = _padded(piece)
            if padded not in found:
                found[padded] = (len(piece), [])
                chars += len(padded)
            holders = found[padded][1]
            if item not in holders:
                holders.append(item)
    yield found


def automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton | None:
    """The automaton of all windows, or None if there are none."""
    machine = ahocorasick.Automaton()
    for text, value in windows.items():
        machine.add_word(text, value)
    if not windows:
        return None
    machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Words of ``text``, runs of words inside windows (first, stop), and items found."""
    words = normalized_words(text)
    if not words or machine is None:
        return len(words), [], []
    body = _padded(words)
    matches = list(machine.iter(body))
    if not matches:
        return len(words), [], []
    spaces = np.flatnonzero(np.frombuffer(body.encode("latin-1"), np.uint8) == 32)
    # A match ends at the space after its last word.
    ends = np.searchsorted(spaces, [end for end, _ in matches])
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, ends - [n for _, (n, _) in matches], 1)
    np.add.at(edge, ends, -1)
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
    return len(words), list(zip(turns[::2], turns[1::2], strict=True)), sorted({i for _, (_, items) in matches for i in items})


def joined_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few runs as possible, in order."""
    joined: list[tuple[int, int]] = []
    for first, stop in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
        else:
            joined.append((first, stop))
    return joined


def passages(text: str | None, n_words: int, runs: list[tuple[int, int]], items: list[str]) -> tuple[int, int, list[str], list[dict]]:
    """Words of ``text``, words inside ``runs``, items, and the runs as code point spans."""
    at = [m.span() for m in _WORD.finditer(text)] if runs else []
    return n_words, sum(b - a for a, b in runs), items, [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]


def mark_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    into: str = "benchmark_hits",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Add the struct ``into``: ``n_words``, ``n_hit`` (words inside an occurrence of a window
    of any item), ``items`` (ids of the items found, sorted as text) and ``spans`` (passages
    hit, in code points, end exclusive).

    Null and empty texts have no words. Items with a null text are never found; a null id
    reads as an empty one. Repeated items count once. The benchmark may have any size: every
    task holds one automaton at a time, of windows with about ``part_chars`` characters, and
    each further one reads all texts again. A column named ``into`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), item_text).distinct().toLocalIterator()
    parts = [df.sparkSession.sparkContext.broadcast(windows) for windows in benchmark_windows(items, window, part_chars)]
    columns = ["n_words", "n_hit", "items", "spans"]
    if len(parts) > 1:
        found = _found_in_parts(df.select(F.col(text).alias("text")), parts)

        @F.pandas_udf(RESULT)
        def together(texts: pd.Series, runs: pd.Series, items: pd.Series) -> pd.DataFrame:
            rows = []
            for t, r, i in zip(texts, runs, items, strict=True):
                known = r is not None
                rows.append(passages(t, len(normalized_words(t)), joined_runs((x["first"], x["stop"]) for x in r) if known else [], sorted(set(i)) if known else []))
            return pd.DataFrame(rows, columns=columns)

        kept = [F.col(c) for c in df.columns if c != into]
        keyed = df.withColumn("__body", F.md5(F.coalesce(F.col(text), F.lit(""))))
        return keyed.join(found, "__body", "left").select(*kept, together(text, "__runs", "__items").alias(into))

    @F.pandas_udf(RESULT)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = automaton(parts[0].value)
        for texts in batches:
            yield pd.DataFrame([passages(t, *scan(t, machine)) for t in texts], columns=columns)

    return df.withColumn(into, hits(text))


def _found_in_parts(texts: DataFrame, parts: list[Broadcast]) -> DataFrame:
    """Runs and items that all parts find, for each text with any: ``__body`` (its hash), ``__runs``, ``__items``."""

    def search(windows: Broadcast) -> DataFrame:
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            machine = automaton(windows.value)
            for batch in batches:
                rows = [(body, *scan(t, machine)[1:]) for body, t in zip(batch["body"], batch["text"], strict=True)]
                yield pd.DataFrame([(b, [{"first": x, "stop": y} for x, y in runs], items) for b, runs, items in rows if runs], columns=["body", "runs", "items"])

        hashed = texts.where("text is not null").select(F.md5("text").alias("body"), "text")
        hits = hashed.mapInPandas(found, f"body string, runs {RUNS}, items array<string>")
        # Equal texts have equal hits.
        return stored(hits.groupBy("body").agg(F.first(F.struct("runs", "items")).alias("hits")), "benchmark-part")

    # One after the other, so that a task never holds two automata.
    all_hits = reduce(DataFrame.union, [search(windows) for windows in parts])
    together = all_hits.groupBy(F.col("body").alias("__body")).agg(F.flatten(F.collect_list("hits.runs")).alias("__runs"), F.flatten(F.collect_list("hits.items")).alias("__items"))
    return stored(together, "benchmark-hits")
