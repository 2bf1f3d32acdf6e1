"""The toxicity model against the same counts in plain Python; all texts are made up."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pytest

from courtflow.llm import toxicity
from courtflow.llm.text_arrays import slices

TEXTS = [("red fish swim", 0), ("red fish sleep", 0), ("a red fish", 0), ("the fish sleep", 0), ("a fish", 0), ("the fish sleep", 0),
         ("blue fish bite", 1), ("blue fish bite", 1), ("a blue fish bite", 1), ("the blue bird", 1), ("red blue", 1)]


def word_difference(texts, before, word):
    """Log-likelihood of ``word`` after ``before`` as toxic less that as ordinary."""
    pairs = [Counter(), Counter()]
    for text, toxic in set(texts):
        words = text.split()
        pairs[toxic].update(set(zip(["", *words], words)))
    words = [Counter(w for _, w in p) for p in pairs]
    size = [sum(w.values()) for w in words]
    less, vocabulary = min(size), len(set(words[0]) | set(words[1]))
    scale = [less / n for n in size]
    known = {w for w in words[0] | words[1] if max(words[0][w], words[1][w]) > 1}

    def left(counts, key, k):
        return max(counts[k][key] - 1, 0) * scale[k]

    def shared(counts, key):
        return min(counts[k][key] * scale[k] for k in (0, 1)) + 1

    def of_word(w, k):
        return ((left(words, w, k) + (shared(words, w) if w in known else 1))
                / (sum(left(words, v, k) for v in known) + less + vocabulary))

    def of_pair(b, w, k):
        if max(pairs[0][b, w], pairs[1][b, w]) < 2 or not {b, w} <= known:
            return 0
        return left(pairs, (b, w), k) + shared(pairs, (b, w)) * 2 * of_word(w, k) / (of_word(w, 0) + of_word(w, 1))

    def chance(k):
        total = sum(of_pair(before, w, k) for w in known) + toxicity.BACKOFF_WEIGHT + (words[k][before] * scale[k] if before in known else 0)
        kept = 1 - sum(of_pair(before, w, k) for w in known) / total
        return of_pair(before, word, k) / total + kept * of_word(word, k)
    return log(chance(1) / chance(0))


def scores(spark, model, texts):
    batch = spark.createDataFrame([(t,) for t in texts], "text string").toArrow().combine_chunks().to_batches()[0]
    return np.concatenate([toxicity.passage_scores(data, offsets, model) for _, data, offsets in slices(batch)])


def test_model_equals_plain_counts(spark):
    model = toxicity.train(spark.createDataFrame(TEXTS, "text string, toxic int"))
    tried = ["blue fish bite", "a red fish", "fish blue unknown", "unknown", "the blue blue fish sleep"]
    for text, (whole, worst) in zip(tried, scores(spark, model, tried)):
        words = text.split()
        expected = [word_difference(TEXTS, b, w) for b, w in zip(["", *words], words)]
        assert whole == pytest.approx(np.mean(expected)) and worst == pytest.approx(max(expected)), text


def test_model_holds_one_number_per_pair_and_two_per_word(spark):
    model = toxicity.train(spark.createDataFrame(TEXTS, "text string, toxic int"))
    pairs, words = len(model["pairs"]), len(model["words"])
    assert pairs and words and sum(a.nbytes for a in model.values()) == 16 * pairs + 24 * words + 16


def test_rare_words_and_fixed_phrases_are_learned(spark):
    """Every fortieth toxic text holds a rare word; others a phrase of ordinary words."""
    rng = np.random.default_rng(5)
    common = [f"w{i}" for i in range(60)]

    def text(*extra):
        return " ".join([*rng.choice(common, 15), *extra, *rng.choice(common, 15)])
    texts = [(text(), 0) for _ in range(900)] + [(text("w1", "w2"), 1) if i % 2 else (text(f"rare{i % 40}"), 1) for i in range(800)]
    rows = [(i, t, toxic) for i, (t, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(5000, text("rare4"), 1), (5001, text(), 0), (5002, None, 0)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs.where("doc_id < 5000").select("doc_id", "toxic")).collect()}
    assert found[5000] > 0.9 > 0.5 > found[5001] and found[5002] < 0.5
    right = [(found[i] >= 0.5) == toxic for i, (_, toxic) in enumerate(texts)]
    assert np.mean(right) > 0.9


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('word', id % 50, if(id % 2 = 0, ' fine', ' foul')) text", "cast(id % 2 as int) toxic")
    counted, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda labelled: counted.append(labelled.count()) or train(labelled))
    monkeypatch.setattr(toxicity, "_fit_curve", lambda seen, fit=toxicity._fit_curve: counted.append(seen.count()) or fit(seen), raising=False)
    toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert sum(counted) == 20_000


def test_curve_equals_the_local_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] + rng.normal(size=300) > 0.5).astype(int)
    seen = spark.createDataFrame([(*map(float, row), int(t)) for row, t in zip(x, y)], "whole double, passage double, toxic int")
    assert toxicity._fit_curve(seen) == pytest.approx(toxicity.fit_logistic(x, y), abs=1e-6)
