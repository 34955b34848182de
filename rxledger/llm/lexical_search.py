"""Rank documents for queries by the rare terms they share, through an index of term signatures.

The index is a Bloom filter per document, stored by bit: each row of a block's bitmap tells which
of its documents have that bit. The rows of a term, combined, mark every document that holds it
and a few more. Sums of term weights over those marks are upper bounds of the scores, and only
documents whose bound reaches a query's tenth best known score are scored from their texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.terms import LETTERS_AND_DIGITS, text_terms
from rxledger.llm.text import stored
from rxledger.llm.word_hashes import WordHashes

# A term is entered once for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 3, 5, 9, 17])
# Bitmap rows that an entry sets, and rows for each entry of a block's fullest document.
ENTRY_ROWS, ROWS_PER_ENTRY = 6, 16
# Rows of a bitmap; beyond the most, more documents are marked by chance, but none is missed.
LEAST_ROWS, MOST_ROWS = 512, 1 << 22
# Documents of a block and cells of its bitmap, at most.
BLOCK_DOCS, BLOCK_CELLS = 1024, 1 << 25
# Characters of query text that are answered in one pass over the index, about.
PASS_CHARS = 200_000


@dataclass(frozen=True)
class Queries:
    """Queries of one pass: each one's terms as places in ``hashes`` and ``weights``."""

    terms: dict[bytes, int]
    hashes: np.ndarray
    weights: np.ndarray
    of_query: list[np.ndarray]


def length_factor(words: int, docs: int, all_words: int) -> int:
    """Length of a document in hundredths of the mean length, drawn a tenth of the way to the mean."""
    return 10 + 90 * words * docs // all_words


def term_score(times, factor):
    """Score of a term of weight 1 that occurs ``times`` times, in whole millionths at most."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


def bitmap_rows(hashes: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The bitmap rows of each term at an occurrence level."""
    mixed = (hashes.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return ((low[:, None] + high[:, None] * np.arange(ENTRY_ROWS, dtype=np.uint64)) % np.uint64(rows)).astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for key, text in zip(batch["key"], batch["text"]):
            words = text_terms(text, LETTERS_AND_DIGITS)
            if words:
                hashes, times = np.unique(WordHashes(words).windows(1), return_counts=True)
                found.append((key, len(words), hashes, times, int(np.searchsorted(LEVELS, times, "right").sum())))
        # Documents with like numbers of entries share a block, so that short ones don't take up long columns.
        found.sort(key=lambda doc: -doc[4])
        while found:
            rows = min(max(LEAST_ROWS, ROWS_PER_ENTRY * found[0][4]), MOST_ROWS)
            docs = min(BLOCK_DOCS, max(8, BLOCK_CELLS // rows))
            block, found = found[:docs], found[docs:]
            bits = np.zeros((rows, len(block)), bool)
            for at, (_, _, hashes, times, _) in enumerate(block):
                for level, least in enumerate(LEVELS):
                    bits[bitmap_rows(hashes[times >= least], level, rows), at] = True
            keys, words = [doc[0] for doc in block], [doc[1] for doc in block]
            yield pd.DataFrame({"keys": [keys], "words": [words], "rows": [rows], "bits": [np.packbits(bits, axis=1).tobytes()]})


def signature_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of ``keys``, their numbers of ``words`` and a bitmap, for :func:`search`.

    Every text with a term is indexed in full. Rows without a key are left out.
    """
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(df.schema[key].dataType)), T.StructField("words", T.ArrayType(T.LongType())),
        T.StructField("rows", T.LongType()), T.StructField("bits", T.BinaryType()),
    ])
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null").mapInPandas(_blocks, schema)


def upper_bounds(block: pd.Series, queries: Queries, docs: int, all_words: int) -> np.ndarray:
    """For each query and document of a block, a score that the true one doesn't exceed."""
    size = len(block["keys"])
    bits = np.frombuffer(block["bits"], np.uint8).reshape(block["rows"], -1)
    factor = np.array([length_factor(int(n), docs, all_words) for n in block["words"]])
    held = np.zeros((len(queries.hashes), size))
    open_terms, before = np.arange(len(queries.hashes)), 0
    for level in range(len(LEVELS)):
        # A document that reaches this level but not the next has at most so many occurrences.
        most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.asarray(block["words"]).clip(min=LEVELS[level])
        score = term_score(most, factor)
        rows = bitmap_rows(queries.hashes[open_terms], level, block["rows"])
        marks = np.bitwise_and.reduce(bits[rows], axis=1)
        some = marks.any(axis=1)
        open_terms = open_terms[some]
        held[open_terms] += np.unpackbits(marks[some], axis=1, count=size) * (score - before).astype(float)
        before = score
    return np.array([queries.weights[terms] @ held[terms] for terms in queries.of_query]).reshape(-1, size)


def exact_scores(text: str, wanted: np.ndarray, queries: Queries, docs: int, all_words: int) -> list[int]:
    """Scores of a text for the ``wanted`` queries."""
    words = text_terms(text, LETTERS_AND_DIGITS)
    times = {queries.terms[w]: n for w, n in Counter(words).items() if w in queries.terms}
    factor = length_factor(len(words), docs, all_words)
    worth = {term: int(queries.weights[term]) * term_score(n, factor) for term, n in times.items()}
    return [sum(worth.get(term, 0) for term in queries.of_query[q].tolist()) for q in wanted]


def _document_counts(texts: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many texts hold each of ``terms``."""
    context = texts.sparkSession.sparkContext
    known = context.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = Counter()
            for text in batch["text"]:
                held.update(known.value.intersection(text_terms(text, LETTERS_AND_DIGITS)))
            yield pd.DataFrame({"term": list(held.keys()), "docs": list(held.values())}, columns=["term", "docs"])

    counted = texts.select("text").mapInPandas(count, "term binary, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    return {bytes(r["term"]): r["docs"] for r in counted.collect()}


def _passes(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries as ``(id, terms)``, in lists of bounded size; rows that share an id are one query."""
    part, size, last = [], 0, None
    for row in queries.orderBy("item").toLocalIterator():
        terms = set(text_terms(row["text"], LETTERS_AND_DIGITS))
        if part and row["item"] == last:
            part[-1][1].update(terms)
        else:
            if size > PASS_CHARS:
                yield part
                part, size = [], 0
            part.append((row["item"], terms))
        size, last = size + len(row["text"] or ""), row["item"]
    if part:
        yield part


def search(df: DataFrame, index: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", top: int = 10) -> DataFrame:
    """``query_key``, ``rank``, ``key`` and ``score`` of the ``top`` rows of ``df`` for each query.

    ``index`` is the stored :func:`signature_index` of ``df``. Terms are runs of letters and digits;
    only those of a query that a document holds count, each once, and rare ones most. Equal scores
    go by key. Queries without any match, and rows or queries without a key, give no rows; rows
    that share a key are ranked apart. Queries are answered in passes over the index, each of a
    bounded amount of query text.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    asked = queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text")).where("item is not null")
    size = index.agg(F.sum(F.size("words")).alias("docs"), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda s, n: s + n)).alias("words")).first()
    docs, all_words = size["docs"] or 0, size["words"] or 1
    item_type, key_type = asked.schema["item"].dataType, texts.schema["key"].dataType
    schema = T.StructType([T.StructField("item", item_type), T.StructField("rank", T.IntegerType()), T.StructField("key", key_type), T.StructField("score", T.LongType())])
    result = spark.createDataFrame([], schema)
    for part in _passes(asked):
        vocabulary = sorted(set().union(*[terms for _, terms in part]))
        if not vocabulary:
            continue
        held = _document_counts(texts, set(vocabulary))
        place = {term: i for i, term in enumerate(vocabulary)}
        weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(t, 0) + 1))) for t in vocabulary], float)
        pack = Queries(place, WordHashes(vocabulary).windows(1), weights, [np.array(sorted(place[t] for t in terms), np.int64) for _, terms in part])
        best = _best(texts, index, pack, docs, all_words, top, key_type)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(part)], T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", item_type)]))
        result = result.unionByName(best.join(F.broadcast(names), "query").select("item", "rank", "key", "score"))
    return result.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")


def _ranked(rows: DataFrame, value: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(value), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _best(texts: DataFrame, index: DataFrame, pack: Queries, docs: int, all_words: int, top: int, key_type: T.DataType) -> DataFrame:
    """The ``top`` rows for each query of one pass, as ``query``, ``rank``, ``key`` and ``score``."""
    queries = texts.sparkSession.sparkContext.broadcast(pack)
    found = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("key", key_type), T.StructField("bound", T.DoubleType())])

    def candidates(least: np.ndarray | None) -> DataFrame:
        """Documents whose bound reaches ``least``, or each block's highest bounds without it."""

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, block in batch.iterrows():
                    bounds = upper_bounds(block, queries.value, docs, all_words)
                    floor = np.zeros(len(bounds)) if least is None else least
                    if least is None and bounds.shape[1] > top:
                        floor = np.partition(bounds, -top, axis=1)[:, -top]
                    query, at = np.nonzero((bounds >= floor[:, None]) & (bounds > 0))
                    keys = pd.Series(block["keys"])
                    yield pd.DataFrame({"query": query, "key": keys.iloc[at].array, "bound": bounds[query, at]})

        return index.mapInPandas(scan, found)

    @F.pandas_udf("array<long>")
    def scores(text: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([exact_scores(t, w, queries.value, docs, all_words) for t, w in zip(text, wanted)], dtype=object)

    def scored(pairs: DataFrame, name: str) -> DataFrame:
        wanted = stored(pairs.groupBy("key").agg(F.collect_set("query").alias("queries")), name)
        rows = texts.join(wanted, "key").select("key", F.explode(F.arrays_zip("queries", scores("text", "queries").alias("scores"))).alias("s"))
        return _ranked(rows.select("key", F.col("s.queries").alias("query"), F.col("s.scores").alias("score")).where("score > 0"), "score", top)

    # The exact scores of the most promising documents show what others have to reach.
    first = scored(_ranked(candidates(None), "bound", 2 * top), "promising-documents")
    least = np.zeros(len(pack.of_query))
    for row in first.where(F.col("rank") == top).select("query", "score").collect():
        least[row["query"]] = row["score"]
    return scored(candidates(least), "possible-documents").select("query", "rank", "key", "score")
