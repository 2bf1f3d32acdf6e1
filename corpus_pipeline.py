"""Prepares documents for training: filter, deduplicate, cut repeats, pack.

``STAGES`` lists the steps in order.  Each takes (spark, documents, folder of the
input tables) and returns the documents it keeps, with the same columns; the
last one returns the packing plan.  ``run`` applies them all and stores every
stage's result, so that a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.near_duplicates import near_duplicates
from courtflow.llm.packing import pack_documents
from courtflow.llm.quality_classifier import score_quality
from courtflow.llm.quality_rules import judge_documents
from courtflow.llm.repeated_text import remove_repeats
from courtflow.session import work_path
from courtflow.sources.tables import table_path


def _kept(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id ``judged`` keeps; a row without an id matches its like."""
    ids = judged.where("kept").select("doc_id").withColumnRenamed("doc_id", "_kept_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a base rule or a proven cutoff rejects."""
    return _kept(docs, judge_documents(docs, spark.read.parquet(table_path(folder, "labels"))))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good.

    The classifier learns from all input documents: among those that the rules
    keep, there may be no bad examples left.
    """
    return _kept(docs, score_quality(docs, spark.read.parquet(table_path(folder, "labels")),
                                     spark.read.parquet(table_path(folder, "documents"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _kept(docs, near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; every document stays."""
    cut = remove_repeats(docs, other=[c for c in docs.columns if c not in ("doc_id", "text")])
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*[columns.get(c, F.col("other").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Length bucket, batch and place of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; the last one's result."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
