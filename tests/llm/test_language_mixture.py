"""Mixtures of many languages, on words made up here."""

from __future__ import annotations

import numpy as np
import pytest

from courtflow.llm import language_mixture

LETTERS = ["abcd", "efgh", "ijkl", "mnop", "qrst"]


def test_text_in_five_languages_keeps_them_all(spark):
    rng = np.random.default_rng(5)
    words = {f"l{i}": ["".join(rng.choice(list(own), 5)) for _ in range(60)] for i, own in enumerate(LETTERS)}
    learned = spark.createDataFrame([(" ".join(own), lang) for lang, own in words.items()], "text string, lang string")
    names, table = language_mixture.train(learned)
    texts = [(size, " ".join(w for own in list(words.values())[:size] for w in own[:20])) for size in range(1, 6)]
    found = language_mixture.identify(spark.createDataFrame(texts, "doc_id long, text string"), names, table).collect()
    for row in found:
        assert row.mixture == pytest.approx({f"l{i}": 1 / row.doc_id for i in range(row.doc_id)}, abs=0.01)
