"""Near duplicates among long texts, whose sets of n-grams need longer bitmaps. Texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from rxledger.llm.near_duplicates import differences, full_bitmap, near_duplicate_groups
from tests.llm import plain


def test_groups_of_long_texts(spark):
    draw = random.Random(11)
    prose = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    texts, shared = [], prose(300)
    for size in (1700, 2600, 2600, 9000):
        body = prose(size) + shared
        for changes in (0, 1, size // 60, size // 25, size // 10):
            copy = list(body)
            for at in draw.sample(range(len(copy)), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain.near_duplicates(rows, 4, 85)
    assert 4 < len({group for _, group in got.values()}) < len(rows)


def test_bitmaps_never_overstate_differences():
    draw = np.random.default_rng(4)
    for n, m in [(0, 1), (1, 5000), (513, 512), (2000, 2300), (40_000, 3)]:
        values = draw.integers(-(1 << 63), 1 << 63, n + m)
        a, b = values[:n], values[n // 2 :]
        least = differences(full_bitmap(a), full_bitmap(b))
        assert least <= len(np.setxor1d(a, b))
    a, b = draw.integers(0, 1 << 62, 4000), draw.integers(0, 1 << 62, 4000)
    assert differences(full_bitmap(a), full_bitmap(b)) > 1200
