"""What the quality classifier learns from, on texts made up here."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from courtflow.llm import quality_classifier


def test_stage_learns_from_documents_that_were_dropped_before(spark, tmp_path):
    rng = np.random.default_rng(4)
    good, bad = (["".join(rng.choice(list(own), 5)) for _ in range(100)] for own in ("abcdefg", "tuvwxyz"))
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad, 60)), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    table.where("doc_id < 400").drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    # No labelled bad document is left, only unlabelled ones.
    left = table.where("quality = 1 or doc_id >= 400").drop("quality")
    kept = corpus_pipeline.apply_quality_classifier(spark, left, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == set(range(1, 600, 2))


def test_rare_class_is_learned(spark):
    """One text in a hundred is bad, and the sample would hold about four of them."""
    rng = np.random.default_rng(8)
    good, bad = (["".join(rng.choice(list(own), 5)) for _ in range(100)] for own in ("abcdefg", "tuvwxyz"))
    rows = [(i, " ".join(rng.choice(good if i % 100 else bad, 60)), int(i % 100 > 0)) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    judged = quality_classifier.score_quality(table.drop("quality"), table.drop("text"), sample=400).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 8000, 100))


def test_fit_over_the_cluster_equals_the_local_one(spark):
    rng = np.random.default_rng(6)
    known = [rng.normal(size=(200, n)).astype(np.float32) / 4 for n in (quality_classifier.TEXT_CELLS, quality_classifier.META_CELLS)]
    labels = np.arange(200) % 2
    for view in known:
        view[:, 0] = labels * 4 - 2
    both = np.hstack(known).astype(np.float16)
    pool = spark.createDataFrame([(bytearray(row.tobytes()),) for row in both], "views binary").repartition(3)
    # A fit to the labelled rows and equal taught ones is the fit to both at once.
    taught = [(1, np.append(np.eye(1, known[1].shape[1])[0] * 5, 0), -3, 3)]
    start = [quality_classifier.fit_logistic(x, labels) for x in known]
    found = quality_classifier._refit(known, labels, pool, taught, start)
    twice = quality_classifier.fit_logistic(np.vstack([known[0], known[0]]), np.append(labels, labels))
    assert np.allclose(found[0], twice, atol=0.05) and np.allclose(found[1], start[1], atol=0.05)
