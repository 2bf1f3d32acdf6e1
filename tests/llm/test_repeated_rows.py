"""A row that comes twice is no repeat of itself.  The texts are made up here."""

from __future__ import annotations

from courtflow.llm.repeated_text import remove_repeats


def test_repeated_rows_stay_whole(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(1, passage), (1, passage), (2, "new " + passage), (2, "new " + passage), (3, None), (3, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in found) == [
        (1, 0, passage), (1, 0, passage), (2, len(passage), "new "), (2, len(passage), "new "), (3, 0, ""), (3, 0, "")]
