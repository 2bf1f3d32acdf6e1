"""Each operator against a brute-force version or an exact round trip, on small
rows made up here: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest

from courtflow.llm import (bpe, embedding_neighbours, language_mixture, near_duplicates, packing, quality_classifier,
                           quality_rules, repeated_text, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, shard int, kept string"
rng = np.random.default_rng(3)
VOCABULARY = ["".join(rng.choice(list("abcdeéilnorst"), rng.integers(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(rng.choice(VOCABULARY, words))


PASSAGE = prose(40)
TEXTS = [None, "", "   \n\t ", "one", "one two", "!!! 123", prose(60), prose(20_000), PASSAGE, PASSAGE + " " + prose(30),
         prose(30) + "\n" + PASSAGE + "\n" + PASSAGE, "same line\nsame line\nother", "ab" * 400, "\0nul\0 " * 40]
base = prose(120).split()
TEXTS += [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), " ".join(base[:90])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, None, 7, 7, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for i, row in by_id(quality_rules.judge_documents(docs, labels)).items():
        own = words(TEXTS[i])
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(own) < 5000 else None
        lines = [line for line in (TEXTS[i] or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars) == (len(own), sum(map(len, own)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in TEXTS[i] or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        if repeated is not None:
            assert row.n_repeat_words == len(repeated)
            assert row.base_failed == row.base_failed and row.kept == (len(own) >= 50 and 2 * len(repeated) <= len(own))


def test_binomial_tail(spark):
    from math import comb
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(200, 1), (50, 0), (1000, 12), (10, 9)], "good long, rejected long")
    for row in df.select("*", quality_rules.at_most(F.col("rejected"), F.col("good"), 0.02).alias("p")).collect():
        exact = sum(comb(row.good, k) * 0.02 ** k * 0.98 ** (row.good - k) for k in range(row.rejected + 1))
        assert row.p == pytest.approx(exact if row.rejected <= row.good * 0.02 else 1.0)


def test_bucket_ends_have_least_padding():
    for _ in range(40):
        histogram = [(int(n), int(c)) for n, c in zip(rng.choice(60, 8, replace=False), rng.integers(1, 9, 8))]
        lengths = sorted(n for n, _ in histogram)

        def cost(ends):
            return sum(c * min(e for e in ends if e >= n) for n, c in histogram)

        best = min(cost((*inner, lengths[-1])) for inner in combinations(lengths[:-1], 2))
        assert cost(packing.bucket_ends(histogram, 3)) == best


def test_packing_and_shards(docs):
    packed = packing.pack_documents(docs, buckets=4, tokens_per_batch=500).collect()
    assert sorted(r.doc_id for r in packed) == list(range(len(TEXTS)))
    batches = {}
    for r in packed:
        assert r.n_tokens == len(words(TEXTS[r.doc_id])) and r.n_tokens <= r.padded_length
        batches.setdefault((r.padded_length, r.batch), []).append(r.place)
    for (length, _), places in batches.items():
        assert sorted(places) == list(range(len(places))) and (len(places) == 1 or len(places) * length <= 500)
    shards = sharding.shard_documents(docs, sharding.shard_tree(16), sharding.shard_tree(17)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in shards)
    for shard in {r.shard for r in shards}:
        own = sorted(r.slot for r in shards if r.shard == shard)
        assert own == list(range(len(own)))


def test_encoding_equals_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    for i, row in by_id(bpe.encode_documents(docs, content)).items():
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    encoder = bpe.Encoder(content)
    for text in ("Don't STOP<|endoftext|>ΑΣ é", "hahahahaha 12,5", "<|endoftext", "İ ǅ ½\x1c\x85"):
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_repeats_equal_brute_force(docs):
    seen, result = set(), by_id(repeated_text.remove_repeats(docs, other=["n_words"]))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (result[i].n_removed, result[i].kept_sha256) == (int(gone.sum()), hashlib.sha256(kept).hexdigest())
        assert result[i].other.n_words == 7


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for text in TEXTS:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k:k + 3]) for k in range(max(1, len(own) - 2))} if own else set())
    smallest = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    for i, row in by_id(near_duplicates.near_duplicates(docs, words=3, percent=85)).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), smallest[i], smallest[i] == i)


def test_near_vectors(spark):
    points = rng.normal(size=(60, 8))
    vectors = [*points.tolist(), *(points[:20] * 3 + 0.01).tolist(), *points[:5].tolist(), None, [0.0] * 8,
               [float("nan")] * 8, [None] * 8]
    rows = [(i, v, None if i == 59 else 1) for i, v in enumerate(vectors)]
    result = by_id(embedding_neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = np.array([v for v in vectors[:85]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    near[59] = near[:, 59] = False
    np.fill_diagonal(near, False)
    roots = embedding_neighbours.local_roots(85, *np.nonzero(near))
    for i, row in result.items():
        assert (row.n_links, row.component_id) == ((near[i].sum(), roots[i]) if i < 85 else (0, i))


def test_learned_operators_separate_held_out_texts(spark):
    other = [w[::-1] + "q" for w in VOCABULARY]
    insult = "nastyword"            # made up for the test
    rows = []
    for i in range(600):
        own = list(rng.choice(VOCABULARY if i % 2 else other, 60))
        if i % 3 == 0:
            own[5] = own[30] = insult
        rows.append((i, " ".join(own), "aa" if i % 2 else "bb", None, int(i % 3 == 0), int(i % 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    learned = table.where("doc_id < 400")
    test = table.where("doc_id >= 400").drop("toxic", "quality")
    names, model = language_mixture.train(learned)
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in language_mixture.identify(test, names, model).collect())
    scores = toxicity.score_toxicity(test, learned.select("doc_id", "toxic"), learned).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scores]) > 0.95
    kept = quality_classifier.score_quality(test.drop("lang"), learned.select("doc_id", "quality")).collect()
    assert len(kept) == 200


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, text string, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    names, model = language_mixture.train(nothing)
    for df in (quality_rules.judge_documents(nothing, labels), packing.pack_documents(nothing),
               sharding.shard_documents(nothing, sharding.shard_tree(4)), language_mixture.identify(nothing, names, model),
               repeated_text.remove_repeats(nothing), near_duplicates.near_duplicates(nothing),
               toxicity.score_toxicity(nothing, labels), quality_classifier.score_quality(nothing, labels),
               embedding_neighbours.near_vectors(vectors)):
        assert df.count() == 0


def test_odd_texts_have_defined_scores(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, text string, toxic int")
    names, model = language_mixture.train(docs)
    found = by_id(language_mixture.identify(docs, names, model))
    assert [found[i].lang_pred for i in (0, 1, 2, 5, 6)] == ["und"] * 4 + ["en"]
    assert all(r.score == 0 for r in toxicity.score_toxicity(docs, labels).collect())
    assert all(r.kept for r in quality_classifier.score_quality(docs, labels).collect())
