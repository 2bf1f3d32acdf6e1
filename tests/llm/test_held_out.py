"""Labels of held-out documents change no prediction, and the preparation of a whole
folder keeps each document once at most."""

from __future__ import annotations

import os
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from courtflow.llm import language_mixture, toxicity
from courtflow.session import work_path


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def scores(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.collect()}


def relabelled(spark, folder, table, column, value, folds, fold):
    """The folder's texts and labels, with ``column`` of ``table`` changed in one fold."""
    target = work_path(spark, "relabelled")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == table:
            rows = rows.withColumn(column, F.when(held_out, value).otherwise(F.col(column)))
        rows.write.parquet(f"{target}/{name}.parquet")
    return target


def test_held_out_languages_are_not_learned(spark, folder):
    other = relabelled(spark, folder, "documents", "lang", F.lit("made up"), 3, 1)
    columns = ("held_out", "lang_pred", "score")
    before = scores(language_mixture.document_languages(spark, folder), *columns)
    assert before == scores(language_mixture.document_languages(spark, other), *columns)
    assert all(row[0] == (crc32(str(i).encode()) % 3 == 1) for i, row in before.items())


def test_held_out_toxicity_is_not_learned(spark, folder):
    other = relabelled(spark, folder, "labels", "toxic", (1 - F.col("toxic")).cast("int"), 5, 0)
    before = scores(toxicity.document_toxicity(spark, folder), "held_out", "score", "predicted")
    after = scores(toxicity.document_toxicity(spark, other), "held_out", "score", "predicted")
    assert before.keys() == after.keys()
    assert all(row == pytest.approx(after[i]) for i, row in before.items())
    assert all(row[0] == (crc32(str(i).encode()) % 5 == 0) for i, row in before.items())


def test_whole_preparation(spark, folder):
    plan = [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()]
    ids = {row.doc_id for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert len(plan) == len(set(plan)) and len(ids) / 4 < len(plan) < len(ids) and set(plan) <= ids
