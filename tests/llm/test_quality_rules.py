"""The divergence verdict of the quality rules, on prose made up for the tests."""

from __future__ import annotations

import random

import pytest

from rxledger.llm.quality_rules import judge_quality, language_references, measured_common_words

SCHEMA = "doc_id int, text string, lang string"
COMMON = {
    "en": "the of and to in a is that for it was on are as with be by this from at",
    "pl": "i w na z do nie się to że jest o za od po jak ale przez tym dla ich",
    "ru": "и в не на с что он по как это но из за то все она так его от для",
    "fi": "ja on ei se että oli hän mutta joka kun",
}
LETTERS = {"en": "abdeilmnorst", "pl": "aąbceęiklłmnosszż", "ru": "абвгдежзиклмнопрст", "fi": "aäeiklmnostuy"}


def prose(draw: random.Random, lang: str, n_words: int = 180) -> str:
    """Sentences of random words, of which two in five are common ones."""
    common, text = COMMON[lang].split(), []
    for i in range(n_words):
        word = draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices(LETTERS[lang], k=draw.randrange(3, 10)))
        text.append((word.capitalize() if i % 12 == 0 else word) + ("." if i % 12 == 11 else ""))
    return " ".join(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Two unlisted languages with enough text to be measured, and one with a single text."""
    draw = random.Random(3)
    texts = [(lang, prose(draw, lang)) for lang, n in (("en", 60), ("pl", 60), ("ru", 60), ("fi", 1)) for _ in range(n)]
    texts += [("en", None), (None, prose(draw, "en")), ("xx", ""), ("ru", "")]
    return spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], SCHEMA)


def test_common_words_of_unlisted_languages_are_measured(corpus):
    assert {k: set(v) for k, v in measured_common_words(corpus).items()} == {k: set(COMMON[k].split()) for k in ("pl", "ru")}


def test_clean_prose_of_every_language_is_kept_and_noise_is_not(spark, corpus):
    draw = random.Random(4)
    noise = " ".join("".join(draw.choices("#*$%&|<>19", k=5)) for _ in range(180))
    word_list = " | ".join("".join(draw.choices(LETTERS["en"], k=7)) for _ in range(120))
    clean = [("pl", prose(draw, "pl")), ("ru", prose(draw, "ru")), ("en", prose(draw, "en")), ("fi", prose(draw, "fi")), (None, prose(draw, "ru"))]
    bad = [("ru", noise), ("fi", noise), (None, noise), ("en", word_list), (None, word_list), ("pl", None), ("pl", "")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(clean + bad)], SCHEMA)
    references = language_references(corpus)
    assert set(references) == {"en", "pl", "ru"}
    kept = {r.doc_id: r.quality.kept for r in judge_quality(docs, references, lang="lang").collect()}
    assert kept == {i: i < len(clean) for i in range(len(clean + bad))}


def test_an_empty_corpus_has_no_references(corpus):
    assert language_references(corpus.where("false")) == {}
