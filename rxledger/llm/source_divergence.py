"""Audit how the vocabularies of a corpus's sources differ within each language.

Every source gives each common term of its language a share of its words. Two sources are as far
apart as the sum of the differences between those shares, and a source's own terms are those that
it uses more than the language as a whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.terms import LETTERS, text_terms
from rxledger.llm.text import stored

# Shares are whole billionths, with so many occurrences added to every term.
SCALE, ADDED = 1_000_000_000, 5
# Terms whose counts one task compares at once, about.
BLOCK_TERMS = 32_768


def share(count: str, total: str, terms: str) -> Column:
    """A term's share in billionths, never 0: ``count`` of ``total`` words, smoothed over ``terms`` terms."""
    return F.expr(f"1 + ({SCALE} * cast({count} + {ADDED} as decimal(28, 0))) div ({total} + {ADDED} * {terms})")


def shares(counts: np.ndarray | int, total: int, terms: int) -> np.ndarray | int:
    """:func:`share` inside a task. Divides three digits at a time, which 64 bits hold for any corpus below 9e15 words."""
    rest, quotient, words = counts + ADDED, 0, total + ADDED * terms
    for _ in range(3):
        quotient, rest = 1000 * quotient + 1000 * rest // words, 1000 * rest % words
    return quotient + 1


def block_distance(a: tuple, b: tuple, terms: int, block_terms: int) -> int:
    """Sum of share differences over a block of terms, for two sources of ``(ids, counts, total)``.

    ``ids`` ascend. The shorter list is looked up in the longer one, so common terms are priced by
    both counts, one-sided terms against the share of an absent term, and absent terms all alike.
    """
    (ids, counts, total), (other_ids, other_counts, other_total) = sorted((a, b), key=lambda side: len(side[0]))
    mine, theirs = shares(counts, total, terms), shares(other_counts, other_total, terms)
    no_mine, no_theirs = shares(0, total, terms), shares(0, other_total, terms)
    at = np.searchsorted(other_ids, ids)
    common = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    common[inside] = other_ids[at[inside]] == ids[inside]
    one_sided = np.ones(len(other_ids), bool)
    one_sided[at[common]] = False
    absent = block_terms - len(other_ids) - int((~common).sum())
    return int(
        np.abs(mine[common] - theirs[at[common]]).sum()
        + np.abs(mine[~common] - no_theirs).sum()
        + np.abs(theirs[one_sided] - no_mine).sum()
        + absent * abs(no_mine - no_theirs)
    )


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words, docs = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            found = text_terms(text, LETTERS)
            words[lang, source].update(found)
            docs[lang, source].update(set(found))
        for (lang, source), counts in words.items():
            rows = [(term.decode("utf-8"), n, docs[lang, source][term]) for term, n in counts.items()]
            yield pd.DataFrame(rows, columns=["term", "n", "docs"]).assign(lang=lang, source=source)


def source_divergence(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance, and part ``term`` the
    ``top`` terms that the source uses more than its language does. Terms are runs of letters in at
    least ``min_docs`` texts of the language. Null texts, languages and sources count as empty ones.
    A source without common terms still has its distances; a language without any has distance 0.
    The result holds every pair of sources of a language, so it suits sources such as crawls or
    publishers, not single pages.
    """
    docs = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    # One shuffle by term serves all three steps: counts of a source, of the language, and the filter.
    counted = docs.mapInPandas(_count_terms, "term string, n long, docs long, lang string, source string").repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    terms = stored(terms.where(F.col("docs") >= min_docs).drop("docs").withColumn("id", F.monotonically_increasing_id()), "common-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    uses = terms.select("lang", "term", "id", "lang_n", F.inline("sources"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.fillna(0, ["terms", "lang_total", "total"]), "sources")

    own = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")
    )
    own = own.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", (F.col("p") - F.col("q")).alias("value"))

    # Blocks keep the term lists that meet in one task short, however many terms a language has.
    placed = uses.join(groups.select("lang", "terms").distinct(), "lang")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS)))
    sizes = placed.groupBy("lang", "block").agg(F.count_distinct("id").alias("block_terms"))
    lists = placed.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("found"))
    lists = groups.join(sizes, "lang").join(lists, ["lang", "source", "block"], "left")
    none = F.array().cast("array<long>")
    lists = stored(lists.select("lang", "source", "block", "total", "terms", "block_terms", F.coalesce("found.id", none).alias("ids"), F.coalesce("found.n", none).alias("counts")), "term-lists")

    @F.pandas_udf("long")
    def distance(ids: pd.Series, counts: pd.Series, total: pd.Series, ids_b: pd.Series, counts_b: pd.Series, total_b: pd.Series, n: pd.Series, size: pd.Series) -> pd.Series:
        rows = zip(ids, counts, total, ids_b, counts_b, total_b, n, size)
        return pd.Series([block_distance((i, c, t), (j, d, u), v, b) for i, c, t, j, d, u, v, b in rows], dtype="int64")

    a, b = lists.alias("a"), lists.alias("b")
    met = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.source") < F.col("b.source")))
    columns = ["a.ids", "a.counts", "a.total", "b.ids", "b.counts", "b.total", "a.terms", "a.block_terms"]
    apart = met.select("a.lang", F.col("a.source").alias("one"), F.col("b.source").alias("other"), distance(*columns).alias("value"))
    apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    apart = apart.select("lang", both_ways.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    # Sources of a language without common terms meet in no block.
    silent = groups.where("terms = 0").select("lang", "source")
    silent = silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return apart.unionByName(silent).withColumn("rank", F.row_number().over(order)).unionByName(ranked)
