"""Find and redact personal data: fixed patterns, and words that give a person away.

Email and IP addresses, card and phone numbers have patterns. A name beside them has none, but
the corpus shows what it discloses: a term that hardly occurs without a certain address or
number identifies its owner. The measure is the pointwise mutual information of term and
entity, as a share of the entity's own information content. At 1 the term never occurs
without the entity, and 0 tells nothing about it. A term found that way gives its owner away
wherever it stands, so it is marked in all texts.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import stored
from rxledger.llm.word_hashes import hash_filter, may_hold

KINDS = ("email", "ip", "card", "phone", "general", "removed")
SPANS = "array<struct<start:int,rank:int,end:int>>"

# The part before the @ is read backwards from it, so long runs of letters cost nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, rank in ``KINDS`` and end of every address and number, in order.

    Matches of one kind do not overlap; those of different kinds may.
    """
    if not text:
        return []
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, end := m.end()))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as disclosing an entity."""

    near: int = 5  # words on each side of the entity
    min_contexts: int = 3  # different surroundings in which both occur
    general_from: float = 0.9  # share of the entity's information: generalise the term ...
    removed_from: float = 0.999  # ... or remove it


def nearby_terms(text: str, near: int) -> Iterator[tuple[str, str, int, int, int]]:
    """Entity, term, start, end and hash of the surroundings for the words around each entity."""
    spans = pattern_spans(text)
    for start, rank, end in spans:
        lo, hi = max(0, start - 40 * near), end + 40 * near
        words = [m for m in _TERM.finditer(text, lo, hi) if not any(m.start() < e and s < m.end() for s, _, e in spans)]
        # A word cut by the edge of what is searched is not a term.
        words = [m for m in words if (m.start() > lo or not lo) and (m.end() < hi or hi >= len(text))]
        before, after = [m for m in words if m.end() <= start][-near:], [m for m in words if m.start() >= end][:near]
        around = zlib.crc32(" ".join(m[0].lower() for m in before + after).encode())
        entity = f"{KINDS[rank]}:{text[start:end].lower() if rank == 0 else re.sub(r'[^0-9.]' if rank == 1 else r'[^0-9]', '', text[start:end])}"
        for m in before + after:
            yield entity, m[0].lower(), m.start(), m.end(), around


def disclosing_terms(df: DataFrame, text: str, rule: Disclosure) -> DataFrame:
    """The words of each text to redact besides its patterns: ``body`` (hash of the text) and ``terms``.

    Terms are learned beside entities and then marked at every place in every text.

    All counts are numbers of rows. Different surroundings are counted apart, so that copies
    of one text prove nothing.
    """
    docs = df.select(F.col(text).alias("text")).where("text is not null")

    def mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body, t in zip(batch["body"], batch["text"], strict=True):
                seen: set = set()
                for entity, term, start, end, around in nearby_terms(t, rule.near):
                    new = [int(x not in seen) for x in (entity, (entity, term))]
                    seen |= {entity, (entity, term)}
                    rows.append((body, entity, term, start, end, around, *new))
            yield pd.DataFrame(rows, columns=["body", "entity", "term", "start", "end", "around", "new_entity", "new_pair"])

    hashed = docs.select(F.md5("text").alias("body"), "text")
    near = stored(
        hashed.mapInPandas(mentions, "body string, entity string, term string, start int, end int, around long, new_entity long, new_pair long"), "entity-terms"
    )
    by_context = near.groupBy("entity", "term", "around").agg(F.sum("new_pair").alias("n"))
    pairs = by_context.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))
    pairs = stored(pairs.where(F.col("contexts") >= rule.min_contexts), "entity-term-counts")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(pairs.select(F.crc32("term").alias("h")), "h"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: Counter[str] = Counter()
            for t in batch["text"]:
                rows.update(set(_TERM.findall(t.lower())))
            terms = list(rows)
            kept = may_hold(wanted.value, np.array([zlib.crc32(t.encode()) for t in terms], np.int64))
            yield pd.DataFrame([(t, rows[t]) for t, k in zip(terms, kept, strict=True) if k], columns=["term", "n"])

    with_term = docs.mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    with_entity = near.groupBy("entity").agg(F.sum("new_entity").alias("with_entity"))
    rows = F.lit(float(docs.count()))
    information = F.log(rows / F.col("with_entity"))
    mutual = F.log(rows * F.col("both") / (F.col("with_entity") * F.greatest("with_term", "both")))
    told = pairs.join(with_entity, "entity").join(with_term, "term").withColumn("share", F.when(information > 0, mutual / information))
    told = stored(told.where(F.col("share") >= rule.general_from).groupBy("term").agg(F.max("share").alias("share")), "disclosing-terms")
    rank = F.when(F.col("share") >= rule.removed_from, KINDS.index("removed")).otherwise(KINDS.index("general"))
    known = hash_filter(told.select(F.crc32("term").alias("h")), "h")
    disclosing = docs.sparkSession.sparkContext.broadcast(known)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body, t in zip(batch["body"], batch["text"], strict=True):
                words = list(_TERM.finditer(t))
                kept = may_hold(disclosing.value, np.array([zlib.crc32(m[0].lower().encode()) for m in words], np.int64))
                if kept.any():
                    spans = pattern_spans(t)
                    starts, ends = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
                    for m in (words[i] for i in np.flatnonzero(kept)):
                        # Words inside an address or number are covered by its span.
                        if ends[bisect_left(starts, m.end())] <= m.start():
                            rows.append((body, m[0].lower(), m.start(), m.end()))
            yield pd.DataFrame(rows, columns=["body", "term", "start", "end"])

    # Without disclosing terms there is nothing to look for.
    placed = hashed.where(F.lit(bool(known.any()))).mapInPandas(places, "body string, term string, start int, end int")
    found = placed.join(told, "term").groupBy("body", "start", "end").agg(F.max(rank).alias("rank"))
    return stored(found.groupBy("body").agg(F.collect_list(F.struct("start", "rank", "end")).alias("terms")), "text-terms")


def find_personal_data(df: DataFrame, text: str = "text", rule: Disclosure = Disclosure(), into: str = "personal") -> DataFrame:
    """Add ``into``, the spans to redact in each text: ``start``, ``rank`` (the kind's place in
    ``KINDS``) and ``end``, in code points with the end exclusive, sorted.

    Null and empty texts have none. Equal texts get equal spans. A column named ``into`` is
    replaced.
    """

    @F.pandas_udf(SPANS)
    def patterns(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "rank": r, "end": e} for s, r, e in pattern_spans(t)] for t in texts])

    columns = [F.col(c) for c in df.columns if c != into]
    terms = disclosing_terms(df, text, rule).withColumnsRenamed({"body": "__body", "terms": "__terms"})
    found = df.withColumns({"__body": F.md5(F.coalesce(F.col(text), F.lit(""))), "__patterns": patterns(text)})
    spans = F.sort_array(F.concat("__patterns", F.coalesce("__terms", F.array().cast(SPANS))))
    return found.join(terms, "__body", "left").select(*columns, spans.alias(into))


def spans_text(spans: Column) -> Column:
    """``spans`` as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: str, spans: list) -> str:
    """``text`` with a mark for each address or number, an initial for each general term, and no removed ones.

    Where spans overlap, the first one's mark stands for all.
    """
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            kind = KINDS[s["rank"]]
            parts += [text[at : s["start"]], {"general": text[s["start"]] + ".", "removed": ""}.get(kind, f"[{kind.upper()}]")]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def redact_personal_data(df: DataFrame, text: str = "text", spans: str = "personal") -> DataFrame:
    """Replace ``text`` by its redacted form, given the spans of :func:`find_personal_data`. Nulls stay null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(s) else redacted(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return df.withColumn(text, redact(text, spans))
