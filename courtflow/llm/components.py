"""Connected components of a link table, entirely on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``), the
    component being its smallest node.

    Every round, each node points all its neighbours and itself to the smallest
    one among them (larger neighbours first, then smaller ones), which halves
    the distances.  A round's links are written to the checkpoint folder, and
    the rounds end when no link changes.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(stored))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = large.where(F.col("a") != F.col("b")).distinct()
        least = small.groupBy("a").agg(F.min("b").alias("least"))
        after = (small.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().transform(stored))
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
