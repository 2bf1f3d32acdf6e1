"""Phrase mining against plain counting, on texts made up here."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from courtflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int, phrase string, rank int"


def counted(texts, longest):
    found = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            found[()] += len(words)
            for length in range(1, longest + 1):
                found.update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    return found


def expected(texts, least, longest, percent, top):
    f = counted(texts, longest)
    candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
    rows = []
    for p, a in candidates.items():
        if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
               for q, b in candidates.items()):
            continue
        score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
        rows.append((-score, -a, " ".join(p).encode(), left, right))
    return [(i + 1, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7), (2, 50)])
def test_collocations(spark, longest, top):
    rng = np.random.default_rng(5)
    words = ["the", "The", "of", "red", "CAR", "über", "ÜBER", "a\0b", "x", "tall", "oak", "tree."]
    weights = np.array([9, 4, 6, 2, 2, 2, 1, 1, 3, 1, 1, 1]) / 33
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", " ?"]
    texts = ["".join(w + gaps[rng.integers(len(gaps))] for w in rng.choice(words, rng.integers(1, 60), p=weights)) for _ in range(150)]
    texts += [None, "", " \t\n", "tall oak tree " * 4000, "tall oak tree", "...", "one"]
    texts += ["rare gem stone"] * 3 + ["odd pair"] * 10
    rows = [(i, text, [None, "en", "a language with a long name"][i % 3], 4, "p", 9) for i, text in enumerate(texts)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, longest=longest, top=top).collect()
    for lang in (None, "en", "a language with a long name"):
        own = expected([row[1] for row in rows if row[2] == lang], 10, longest, 50, top)
        assert sorted(tuple(row)[1:] for row in found if row.lang == (lang or "und")) == own
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_unlucky_sample_changes_nothing(spark):
    """With next to nothing sampled, further passes still find every phrase."""
    texts = ["new york city hall is far", "old new york city"] * 30
    docs = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string")
    found = phrases.frequent_phrases(docs, longest=4, sample_one_in=1 << 40).collect()
    own = {" ".join(p): n for p, n in counted(texts, 4).items() if n >= 10}
    assert {row.phrase: row.n for row in found} == own and len(found) == len(own)


def test_exact_score_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("70000000000001L a", "90000000000007L l", "80000000000003L r")
    found = row.select(phrases._score("a", "l", "r")).first()[0]
    assert found == 10**6 * 70000000000001**2 // (90000000000007 * 80000000000003)
