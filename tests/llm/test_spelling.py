"""Spelling variants against a plain comparison of all words, on words made up here."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from courtflow.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, letters=5, least=3):
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    forms, rows = {}, []
    for word, n in words.items():
        near = [w for w in words if differ_by_one(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        rows.append([word, forms[word], None, n, len(near), words[best] if forms[word] else None])
    for row in rows:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("block_letters", [1 << 15, 40, 1])
def test_variants(spark, monkeypatch, block_letters):
    """With small blocks the search takes several rounds of halving."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    rng = np.random.default_rng(2)
    counts = Counter({"".join(rng.choice(list("abé"), rng.integers(3, 9))): int(2 ** rng.integers(0, 9)) for _ in range(700)})
    counts |= {"aaaaaaa": 900, "aaaaaa": 400, "aaaaa": 100, "ab" * 300: 8, "ab" * 299 + "a": 4, "ÿ" * 5: 3, "ÿÿÿÿ": 9}
    rows = [*counts.items(), ("aaaaa", 1), (None, 50)]
    counts["aaaaa"] += 1
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted(map(tuple, found)) == expected(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_counts(spark):
    texts = [None, "", "Ünder ünder, ÉTÉ×x÷ Ā a1b Straße's", "ABC abc\n" * 3000, "é", "é", "日本ab語"]
    docs = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int").repartition(2)
    own = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {row.word: row.n for row in spelling.count_words(docs).collect()} == own
