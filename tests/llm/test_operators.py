"""Corpus operators against their plain definitions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from rxledger.llm.decontaminate import benchmark_windows, mark_benchmark_passages
from rxledger.llm.near_duplicates import near_duplicate_groups
from rxledger.llm.packing import SIZES, pack_sequences
from rxledger.llm.personal_data import find_personal_data
from rxledger.llm.quality_rules import judge_quality
from rxledger.llm.repeated_passages import remove_repeated_passages
from rxledger.llm.shards import shuffled_shards
from tests.llm import plain

SCHEMA = "doc_id long, text string, shard string"
ODD = [None, "", " \n\t ", "one", "ONE", "two words", "é É x", "### $$$ |||", "x " * 3000]


@pytest.fixture(scope="module")
def rows():
    """Random prose with shared passages, near copies, exact copies and odd texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    shared, texts = prose(70), list(ODD)
    for _ in range(40):
        body = prose(draw.randrange(20, 200))
        at = draw.randrange(len(body))
        texts.append(" ".join(body[:at] + shared[draw.randrange(10) :] + body[at:]) if draw.random() < 0.5 else "\n".join(body))
    for text in texts[12:24]:
        near = text.split()
        near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(near), text]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The column ``shard`` clashes with a result's name."""
    return spark.createDataFrame([(k, t, "old") for k, t in rows], SCHEMA)


def test_repeated_passages_go_from_later_documents(docs, rows):
    got = {r.doc_id: (r.passages.n_words, r.passages.n_removed, r.passages.kept) for r in remove_repeated_passages(docs).collect()}
    assert got == plain.repeated_passages(rows, 50)
    assert any(removed for _, removed, _ in got.values())


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_follow_all_links(docs, rows, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size=size, percent=percent).collect()}
    assert got == plain.near_duplicates(rows, size, percent)


def test_quality_counts(docs, rows):
    got = {r.doc_id: tuple(r.quality[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in judge_quality(docs, {}).collect()}
    assert got == {k: plain.quality_counts(t) for k, t in rows}


def test_benchmark_passages(spark, docs, rows):
    long = next(t for _, t in rows if t and len(t.split()) > 60 and "x x" not in t)
    items = [(1, "Q: " + " ".join(long.split()[5:40]).upper()), (2, "one"), (3, None), (4, ""), (20, "two, WORDS"), (20, "two, WORDS")]
    marked = mark_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) for r in marked.collect()}
    assert got == {k: plain.benchmark_hits(t, items, 13) for k, t in rows}
    assert sum(hit > 0 for _, hit, _ in got.values()) >= 3


def test_a_benchmark_of_any_size_is_searched_in_parts(spark, docs, rows):
    long = next(t for _, t in rows if t and len(t.split()) > 60 and "x x" not in t).split()
    items = [(k, " ".join(long[k : k + 30])) for k in (0, 9, 25)] + [(3, "one"), (4, "two words"), (5, None), (6, "." * 4_100_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(list(benchmark_windows([(str(i), t) for i, t in items], part_chars=500))) > 3
    whole, parts = ({r.doc_id: r.benchmark_hits for r in mark_benchmark_passages(docs, benchmark, **size).collect()} for size in ({}, {"part_chars": 500}))
    assert parts == whole
    assert {k: (h.n_words, h.n_hit, h["items"]) for k, h in parts.items()} == {k: plain.benchmark_hits(t, items[:-1], 13) for k, t in rows}


def test_personal_data_patterns(spark):
    texts = [None, "", "a@b.c@d.e @x.y@z.w", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 1234-5678, +1 2", "call ada at ada@mail.test or +44 20 7946 0958"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in found.collect():
        assert [(s["start"], s["rank"], s["end"]) for s in r.personal if s["rank"] < 4] == plain.pattern_spans(texts[r.doc_id])


def test_a_term_that_occurs_only_with_an_address_is_found(spark):
    texts = [f"note {i} from zebedee zeb@mail.test about {'abcdefghij'[i]}ond matters" for i in range(6)] + [f"note from nobody about matters {i}" for i in range(60)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in found.where("doc_id < 6").collect():
        assert "zebedee" in {texts[r.doc_id][s["start"] : s["end"]] for s in r.personal if s["rank"] >= 4}


def test_a_disclosing_term_is_marked_wherever_it_stands(spark):
    far = " and so on" * 30
    texts = [f"note {i} from zebedee zeb@mail.test about {'abcdefghij'[i]}ond matters{far} Zebedee{far} zebedee bob@mail.test" for i in range(6)]
    texts += ["a word with zebedee"] + [f"note from nobody about matters {i}" for i in range(600)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in found.where("doc_id < 10").collect():
        marked = [s["start"] for s in r.personal if s["rank"] >= 4 and texts[r.doc_id][s["start"] : s["end"]].lower() == "zebedee"]
        assert marked == [m.start() for m in re.finditer("zebedee", texts[r.doc_id], re.IGNORECASE)]


def test_shards_are_even_and_reproducible(docs, rows):
    places = [sorted((r.doc_id, r.shard, r.slot) for r in shuffled_shards(d, ["doc_id"], 7).collect()) for d in (docs, docs.repartition(5))]
    assert places[0] == places[1]
    slots = {s: sorted(slot for _, shard, slot in places[0] if shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) and len(rows) // 7 <= len(v) <= len(rows) // 7 + 1 for v in slots.values())


def test_packed_sequences_hold_every_token_once(spark):
    lengths = [None, -3, 0, 1, 511, 512, 513, 4096, 4097, 20_000, *range(5, 900, 7)]
    packed = pack_sequences(spark.createDataFrame(list(enumerate(lengths)), "k int, n long"), "k", "n").collect()
    room: dict = {}
    for k, n in enumerate(lengths):
        pieces = sorted((r.start, r.length) for r in packed if r.k == k)
        assert sum(length for _, length in pieces) == max(0, n or 0)
    for r in packed:
        if r.length:
            assert r.sequence_size in SIZES
            room.setdefault((r.sequence, r.sequence_size), []).append((r.offset, r.offset + r.length))
    for (_, size), spans in room.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= size and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    for result in (remove_repeated_passages(none), near_duplicate_groups(none), judge_quality(none, {}), find_personal_data(none), shuffled_shards(none, ["doc_id"]), pack_sequences(none, "doc_id", "doc_id")):
        assert result.count() == 0


def test_plain_words_match_their_pattern():
    assert re.findall(plain.WORD, "a b c\x0bd") == ["a b", "c", "d"]
