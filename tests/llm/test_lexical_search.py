"""Ranked search against its plain definition. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rxledger.llm import lexical_search as ls
from tests.llm import plain

SCHEMA = "doc_id long, text string, score string, query long, rank long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    prose = lambda: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=draw.randrange(1, 150)))
    texts = [prose() for _ in range(150)]
    # Ties, odd texts, one very long text, one with a word many times over.
    texts += [*texts[:8], None, "", "--- !!", "é É", "w250 " * 3000, " ".join(words * 400)]
    return [*enumerate(texts), (None, "w250 w251")]


@pytest.fixture(scope="module")
def queries():
    draw = random.Random(9)
    asked = [(i, " ".join(draw.sample([f"W{i}" for i in range(320)], 12))) for i in range(25)]
    return [*asked, (25, None), (26, ""), (27, "nowhere"), (28, "É"), (3, "w1 w299"), (3, "w1 w299"), (None, "w1")]


@pytest.mark.parametrize("pass_chars", [100, 200_000])
def test_best_documents(spark, rows, queries, pass_chars, monkeypatch):
    monkeypatch.setattr(ls, "PASS_CHARS", pass_chars)
    docs = spark.createDataFrame([(*r, "old", 1, 2) for r in rows], SCHEMA)
    found = ls.search(docs, ls.signature_index(docs), spark.createDataFrame(queries, "item_id long, text string"), top=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain.search(rows, queries, 4))


def test_empty_tables(spark, rows, queries):
    docs = spark.createDataFrame([(*r, "old", 1, 2) for r in rows[:5]], SCHEMA)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for some, q in ((docs.where("false"), asked), (docs, asked.where("false"))):
        assert ls.search(some, ls.signature_index(some), q).count() == 0
