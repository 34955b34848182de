"""Group documents whose sets of word n-grams are nearly equal.

Two sets link when their Jaccard similarity reaches a threshold. An index lists each n-gram's
sets with its position in them, and only the few leading n-grams of a set are indexed. Set
relations save most of the remaining work:

- equal sets are one entry, and its answers hold for all their documents;
- lists are cut into blocks by set size, and a set only meets the blocks that can hold its
  partners;
- size and position within a list show that most entries cannot link, and bitmaps of the
  sets' difference rule out most others, without reading the sets;
- sets that link to one of the heads of a list share its answers so far. Only pairs that are
  still in different groups are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.text import stored, stored_meanwhile
from rxledger.llm.word_hashes import WordHashes, hash_filter, may_hold
from rxledger.operators.components import connected_components

# Frequent n-grams, which go last in every set; only speed depends on which they are. They are
# counted where enough of the texts read at once hold them.
MAX_FREQUENT = 100_000
TEXTS_AT_ONCE, FREQUENT_AT_ONCE = 2000, 10
# Sets of a list's block that all others are compared with first.
HEADS = 8
# 64-bit words of a set's bitmap.
BITMAP = 8


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, with A-Z in lower case.

    A text with fewer words gives one hash of them all; one without words gives none.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    found = np.sort(WordHashes(words).windows(min(size, len(words))))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def needed(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Fewest common n-grams of a set of ``n`` with any set it links to."""
    return -(-n * percent // 100)


def among(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the sorted ``hashes``."""
    return hashes[np.searchsorted(hashes, values).clip(max=len(hashes) - 1)] == values if len(hashes) else np.zeros(len(values), bool)


def leading(hashes: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams by which a set is indexed: linked sets share at least one.

    All sets are read in one order, rare n-grams before ``frequent`` ones. A linked set can
    only miss so many, so it cannot miss all of the first ones.
    """
    common = among(hashes, frequent)
    ordered = np.concatenate([hashes[~common], hashes[common]])
    return ordered[: len(hashes) - needed(len(hashes), percent) + 1] if len(hashes) else hashes


def parity_bitmap(hashes: np.ndarray, words: int = BITMAP) -> np.ndarray:
    """Bits that two sets disagree on number at most as many as the n-grams that only one holds.

    ``words`` is a power of two. The halves of a bitmap, combined by XOR, are the shorter bitmap.
    """
    odd = np.bincount(hashes & (64 * words - 1), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A parity bitmap of at least one bit for each n-gram, so that it tells large sets apart too."""
    return parity_bitmap(hashes, max(BITMAP, 1 << (max(1, len(hashes)) - 1).bit_length() >> 6))


def differences(a: np.ndarray, b: np.ndarray) -> int:
    """How many n-grams only one of two sets holds, at least, by their full bitmaps."""
    short, long = sorted((a, b), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count((folded ^ short).view(np.uint64)).sum())


def _digest(hashes: np.ndarray) -> int:
    mixed = (hashes.view(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) * np.uint64(0xE7037ED1A0B428DB)
    return int(np.sum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64).astype(np.int64))


def _frequent(rows: DataFrame) -> np.ndarray:
    """The most frequent n-grams, from those that ``rows`` report as ``often``, ``times``."""
    counted = rows.select(F.explode(F.arrays_zip("often", "times")).alias("c")).groupBy("c.often").agg(F.sum("c.times").alias("n"))
    return np.array(sorted(r["often"] for r in counted.orderBy(F.desc("n"), "often").limit(MAX_FREQUENT).select("often").collect()), np.int64)


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links with the same groups as ``links``, about one for each set.

    A set joins the least of its partners, and so do the others. Near copies have much the
    same partners, so those links are few.
    """
    partners = links.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("all"))
    between = partners.select(F.explode("all").alias("a"), "least").where("a <> least").distinct()
    return stored(partners.select("a", "least").union(between).withColumnRenamed("least", "b"), "fewer-links")


def _size_block(n: Column, percent: int) -> Column:
    """Block of a set by size: linked sets lie in the same block or in neighbouring ones."""
    return F.floor(F.log(n) / (1.001 * math.log(101 / percent))).cast("int")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two index entries can belong to linked sets, by size, position and bitmap."""
    col = lambda side, name: F.col(f"{side}.{name}")
    total = col(a, "n") + col(b, "n")
    common = F.ceil(total * percent / (100 + percent) - 1e-9)
    # Rare n-grams come first, so what follows the shared one bounds what else can be shared.
    rest = 1 + F.least(col(a, "n") - col(a, "at") - 1, col(b, "n") - col(b, "at") - 1)
    apart = sum(F.bit_count(col(a, f"b{i}").bitwiseXOR(col(b, f"b{i}"))) for i in range(BITMAP))
    sizes = F.least(col(a, "n"), col(b, "n")) * 100 >= F.greatest(col(a, "n"), col(b, "n")) * percent
    return sizes & (rest >= common) & (apart <= total - 2 * common)


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row.

    The set of a row holds its distinct runs of ``size`` words, or all its words as one run if
    there are fewer. Two rows link when 100 times the common part is at least ``percent``
    times the union, and ``component_id`` is the smallest key that links lead to. Rows without
    words link with nothing and stand alone, as do rows with a null key.
    """
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    context = df.sparkSession.sparkContext

    @F.pandas_udf("n long, digest long, bitmap binary, often array<long>, times array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # A few texts at a time, as their sets take up more memory than they do.
            yield pd.concat([part(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])

    def part(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, size) for t in texts]
        grams, n = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_counts=True)
        often = n >= FREQUENT_AT_ONCE
        # The first row carries the frequent n-grams of all.
        first = lambda values: [values, *[None] * (len(sets) - 1)][: len(sets)]
        bitmaps = [full_bitmap(s).tobytes() for s in sets]
        return pd.DataFrame({"n": [len(s) for s in sets], "digest": [_digest(s) for s in sets], "bitmap": bitmaps, "often": first(grams[often]), "times": first(n[often])})

    rows = stored(docs.select("id", describe("text").alias("s")).select("id", "s.*"), "shingle-sets")
    # The first document of each distinct set stands for all that share it.
    sets = stored(rows.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id")), "distinct-sets")
    salted = docs.where("id is not null and text is not null").select(F.xxhash64("id").alias("salt"), "text")
    frequent = context.broadcast(_frequent(rows))
    heads = context.broadcast(hash_filter(sets.select(F.xxhash64("id").alias("place")), "place"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams, digests = [], []
            for text in batch["text"][may_hold(heads.value, batch["salt"].to_numpy())]:
                found = shingles(text, size)
                grams.append(leading(found, frequent.value, percent).copy())
                digests.append(_digest(found))
            digests = np.repeat(np.array(digests, np.int64), [len(g) for g in grams])
            yield pd.DataFrame({"gram": np.concatenate([*grams, np.zeros(0, np.int64)]), "digest": digests})

    listed = salted.mapInPandas(index, "gram long, digest long")
    shared = listed.groupBy("gram").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a < b").select("gram")
    shared = stored(shared, "shared-shingles")
    wanted = context.broadcast(hash_filter(shared, "gram"))
    filters = [frequent, heads, wanted]

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"][may_hold(heads.value, batch["salt"].to_numpy())]:
                grams = shingles(text, size)
                first = leading(grams, frequent.value, percent)
                at = np.flatnonzero(may_hold(wanted.value, first))
                one = np.concatenate([[_digest(grams), len(grams)], parity_bitmap(grams)])
                found.append(np.column_stack([first[at], at, np.tile(one, (len(at), 1))]))
            yield pd.DataFrame(np.concatenate([*found, np.zeros((0, 4 + BITMAP), np.int64)]), columns=columns)

    columns = ["gram", "at", "digest", "n", *[f"b{i}" for i in range(BITMAP)]]
    listed = salted.mapInPandas(entries, ", ".join(f"{c} long" for c in columns))
    lists = listed.join(shared, "gram", "left_semi").dropDuplicates(["gram", "digest"])
    lists = stored(lists.withColumn("block", _size_block(F.col("n"), percent)), "shingle-lists")

    @F.pandas_udf("boolean")
    def close(n_a: pd.Series, a: pd.Series, n_b: pd.Series, b: pd.Series) -> pd.Series:
        total = n_a + n_b
        apart = [differences(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)) for x, y in zip(a, b, strict=True)]
        return pd.Series(apart, dtype="int64") <= total - 2 * -(-total * percent // (100 + percent))

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the candidate ``pairs`` (``a``, ``b``) that link."""
        # Whole sets are large and travel once for each pair, so bitmaps of their size come first.
        pairs = stored(pairs.distinct(), "candidate-pairs")
        ends = lambda of: of.select(F.col("a").alias("digest")).union(of.select("b")).distinct()
        marks = rows.select("id", "digest", "n", "bitmap").join(sets.join(ends(pairs), "digest"), ["id", "digest"]).dropDuplicates(["digest"])
        left, right = (marks.select(F.col("digest").alias(s), F.struct("n", "bitmap").alias(f"of_{s}")) for s in "ab")
        pairs = stored(pairs.join(left, "a").join(right, "b").where(close("of_a.n", "of_a.bitmap", "of_b.n", "of_b.bitmap")).select("a", "b"), "close-pairs")
        used = stored(sets.join(ends(pairs), "digest"), "compared-sets")
        asked = context.broadcast(hash_filter(used.select(F.xxhash64("id").alias("place")), "place"))
        filters.append(asked)

        def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch = batch[may_hold(asked.value, batch["salt"].to_numpy())]
                found = [shingles(t, size) for t in batch["text"]]
                yield pd.DataFrame({"salt": batch["salt"].to_numpy(), "digest": np.array([_digest(f) for f in found], np.int64), "grams": [f.tobytes() for f in found]})

        whole = salted.mapInPandas(contents, "salt long, digest long, grams binary")
        whole = whole.join(used.select("digest", F.xxhash64("id").alias("salt")), ["digest", "salt"], "left_semi").dropDuplicates(["digest"]).select("digest", "grams")

        @F.pandas_udf("boolean")
        def link(a: pd.Series, b: pd.Series) -> pd.Series:
            def linked(x: bytes, y: bytes) -> bool:
                common = int(among(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)).sum())
                return 100 * common >= percent * ((len(x) + len(y)) // 8 - common)

            return pd.Series([linked(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

        with stored_meanwhile(whole, "set-contents") as whole:
            left, right = (whole.select(F.col("digest").alias(s), F.col("grams").alias(f"of_{s}")) for s in "ab")
            return stored(pairs.join(left, "a").join(right, "b").where(link("of_a", "of_b")).select("a", "b"), "links")

    # Sets that link with a head of one of their lists' blocks join its group. A block has several
    # heads, since a list may also hold sets that only share a passage.
    same_block = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.block") == F.col("y.block"))
    seeking = lambda of: of.withColumn("block", F.explode(F.array(*[F.col("block") + step for step in (-1, 0, 1)])))
    order = Window.partitionBy("gram", "block").orderBy(F.xxhash64("digest"))
    head = lists.withColumn("order", F.row_number().over(order)).where(F.col("order") <= HEADS)
    promising = seeking(lists).alias("x").join(head.alias("y"), same_block & (F.col("x.digest") != F.col("y.digest")) & _may_link("x", "y", percent))
    links = _fewer_links(verified(promising.select(F.greatest("x.digest", "y.digest").alias("a"), F.least("x.digest", "y.digest").alias("b"))))
    groups = stored(connected_components(links, "a", "b"), "first-groups")
    # Then only pairs of different groups are open.
    labelled = lists.join(groups, lists["digest"] == groups["node"], "left").withColumn("group", F.coalesce("component", "digest")).drop("node", "component")
    labelled = stored(labelled, "labelled-lists")
    across = seeking(labelled).alias("x").join(labelled.alias("y"), same_block & (F.col("x.digest") > F.col("y.digest")) & (F.col("x.group") != F.col("y.group")) & _may_link("x", "y", percent))
    links = links.union(_fewer_links(verified(across.select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")))))
    groups = connected_components(links, "a", "b")
    named = sets.join(groups, sets["digest"] == groups["node"], "left").withColumn("group", F.coalesce("component", "digest")).select("digest", "id", "group")
    least = named.groupBy("group").agg(F.min("id").alias("component_id"))
    answers = stored(named.join(least, "group").select("digest", "component_id"), "set-groups")
    for values in filters:
        values.destroy()
    # Rows without a set or key stay out of the join, where they would all meet in one task.
    alone = rows.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component_id"))
    grouped = rows.where("n > 0 and id is not null").join(answers, "digest").select("id", "n", "component_id")
    return grouped.unionByName(alone).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")
