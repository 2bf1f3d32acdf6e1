"""Cutoffs proven on labelled documents, on texts made up here."""

from __future__ import annotations

from courtflow.llm import quality_rules


def test_cutoffs_are_proven_on_1100_good_documents(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    symbols = " ".join(f"w{i}#" for i in range(60))
    rows = [(i, plain, 1) for i in range(1100)] + [(i, symbols, 0) for i in range(1100, 1120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(table.drop("quality"), table.drop("text"))
    found = {(r.doc_id < 1100, r.rejected_by) for r in judged.collect()}
    assert found == {(True, None), (False, "symbols_per_100_words")}


def test_few_good_documents_prove_nothing(spark):
    rows = [(i, " ".join(f"w{k}#" for k in range(60)), int(i < 1000)) for i in range(1010)]
    rows = [(i, text.replace("#", "") if good else text, good) for i, text, good in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert quality_rules.judge_documents(table.drop("quality"), table.drop("text")).where("not kept").isEmpty()
