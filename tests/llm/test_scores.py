"""Quality and severity scores on texts held out from training. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rxledger.llm.personal_data import find_personal_data, redact_personal_data
from rxledger.llm.quality_classifier import score_quality, train_quality_model
from rxledger.llm.repeated_passages import remove_repeated_passages
from rxledger.llm.toxicity import grade_toxicity, train_severity_model

WORDS = "river stone bridge market winter garden letter window silver morning paper harbour".split()
RUDE = ["grubnose", "muckwit", "sodbrain"]  # stand in for abusive words
ODD = [None, "", " \n ", "x", "long " * 100_000]


@pytest.fixture(scope="module")
def tables(spark):
    """Texts with labels: bad ones are symbol noise, toxic ones hold rude words. The last 100 have no label."""
    draw, docs, labels = random.Random(8), [], []
    for i in range(500):
        toxic, good = int(i % 5 == 0), int(i % 2 == 0)
        words = [draw.choice(WORDS) if good or draw.random() < 0.5 else "#$%&" for _ in range(40)] + (RUDE[: 1 + i % 3] if toxic else [])
        draw.shuffle(words)
        docs.append((i, " ".join(words), "old"))
        labels.append((i, good, toxic))
    docs += [(500 + i, t, "old") for i, t in enumerate(ODD)]
    texts = spark.createDataFrame(docs, "doc_id int, text string, label string")
    known = [*labels[:400], (None, 1, 1), (3, None, None)]
    return texts, spark.createDataFrame(known, "doc_id int, quality int, toxic int"), labels[400:]


def test_quality_of_held_out_texts(tables):
    docs, labels, held_out = tables
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(good) for i, good, _ in held_out)


def test_severity_of_held_out_texts(tables):
    docs, labels, held_out = tables
    graded = {r.doc_id: r.toxicity for r in grade_toxicity(docs, train_severity_model(docs, labels)).collect()}
    assert all(graded[i].toxic == bool(toxic) for i, _, toxic in held_out)
    assert not any(graded[500 + i].toxic for i in range(len(ODD)))
    severity = lambda n: [graded[i].severity for i, _, toxic in held_out if toxic and 1 + i % 3 == n]
    assert max(severity(1)) < min(severity(3))


def test_models_without_labels(tables):
    docs, labels, _ = tables
    none = labels.where("false")
    assert {r.quality_score for r in score_quality(docs, train_quality_model(docs, none)).collect()} == {0.5}
    assert {r.toxicity.toxic for r in grade_toxicity(docs, train_severity_model(docs, none)).collect()} == {False}


def test_columns_named_like_helpers_stay(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, "a", "b"), (2, f"{passage} end mail@site.test", "c", "d")], "id int, text string, terms string, body string")
    cut = {r.id: (r.terms, r.body, r.passages.kept) for r in remove_repeated_passages(docs, key="id").collect()}
    assert cut == {1: ("a", "b", passage), 2: ("c", "d", "end mail@site.test")}
    clean = {r.id: (r.terms, r.text) for r in redact_personal_data(find_personal_data(docs)).select("id", "terms", "text").collect()}
    assert clean == {1: ("a", passage), 2: ("c", f"{passage} end [EMAIL]")}
