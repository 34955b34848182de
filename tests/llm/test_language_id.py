"""Languages of short made-up texts."""

from __future__ import annotations

from rxledger.llm.language_id import identify_language, train_language_model


def test_languages_and_texts_without_letters(spark):
    known = [("the cat and the dog with this hat", "en"), ("der hund und die katze mit dem hut", "de")] * 5
    labelled = [(i, *row) for i, row in enumerate([*known, (None, "en"), ("no label", None)])]
    model = train_language_model(spark.createDataFrame(labelled, "doc_id int, text string, lang string"))
    texts = ["this is the dog", "und das ist der hund", "½ ² 3", "", None, "12 --", "the dog " * 300_000]
    rows = identify_language(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, score string"), model).collect()
    assert [r.language.lang for r in sorted(rows, key=lambda r: r.doc_id)] == ["en", "de", "und", "und", "und", "und", "en"]
    assert all(0 <= r.language.score <= 1 for r in rows)
