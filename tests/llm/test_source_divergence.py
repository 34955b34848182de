"""Source vocabularies against their plain definition. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rxledger.llm import source_divergence as sd
from tests.llm import plain

SCHEMA = "term string, lang string, source string, text string, value long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("ab", "Cé", "ÉD", "x") for b in "abcdefgh"]
    texts = [(lang, source, " ".join(draw.choices(words[: 8 * (1 + i % 4)], k=draw.randrange(40)))) for i in range(160) for lang, source in [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "ü", None]))]]
    # Repeated rows, a source without words, languages without common terms, one very long text.
    return [*texts, *texts[:9], ("en", "silent", None), ("en", "silent", "1 2 3"), ("rare", "a", "once"), ("rare", "b", ""), ("rare", "c", None), ("de", "long", "abc1abd " * 200_000)]


@pytest.mark.parametrize("block", [2, 32_768])
def test_distances_and_own_terms(spark, rows, block, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    docs = spark.createDataFrame([("old", *r, 1) for r in rows], SCHEMA)
    got = sd.source_divergence(docs, min_docs=12, top=3).collect()
    assert sorted(map(tuple, got)) == sorted(plain.source_divergence(rows, 12, 3))
    assert {"pair", "term"} == {r.part for r in got} and any(r.lang == "rare" for r in got)


def test_no_documents_have_no_sources(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    for count, total, terms in [(0, 0, 1), (7, 9, 3), (10**15, 8 * 10**15, 10**9), (8 * 10**15, 8 * 10**15, 1)]:
        assert sd.shares(count, total, terms) == 1 + 10**9 * (count + 5) // (total + 5 * terms)
