"""Hierarchical weighted hash tree: which shard each document belongs to.

A document descends region, rack and shard levels.  At each node every child
draws ``-ln(u) / weight`` from a hash of the document id and the child's name,
and the smallest draw wins, so a child receives documents in proportion to its
weight.  A draw depends on nothing but the id, the child and its weight:
changing one subtree's weight moves documents only into or out of that subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.numbering import cells_for, number_rows
from courtflow.sources.tables import table_path

# region name -> rack name -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def shard_tree(shards: int, founding: int = 16, racks: int = 2, shards_per_rack: int = 2) -> dict:
    """A tree of ``shards`` equal shards.

    The first ``founding`` shards fill regions of ``racks`` x ``shards_per_rack``.
    Every later shard opens a region of its own, so adding it changes no
    existing weight and documents move only into the new shard.
    """
    tree: dict = {}
    for shard in range(shards):
        if shard < founding:
            region, rack = divmod(shard // shards_per_rack, racks)
            names = f"region-{region}", f"rack-{region}-{rack}"
        else:
            names = f"added-{shard}", f"rack-added-{shard}"
        tree.setdefault(names[0], {}).setdefault(names[1], {})[shard] = 1.0
    return tree


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight`` from 52 bits of the hash."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12).cast("double")
    return -F.log((bits + 0.5) / F.lit(float(2 ** 52))) / F.lit(float(weight))


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a document id; a null id is a key like any other.

    Subtrees without weight receive nothing.
    """
    live = {name: child for name, child in tree.items() if _weight(child) > 0}
    below = [shard_of(key, child) if isinstance(child, Mapping) else F.lit(int(name))
             for name, child in live.items()]
    if len(below) == 1:
        return below[0]
    draws = F.array(*[F.struct(_draw(key, str(name), _weight(child)).alias("draw"), F.lit(i).alias("child"))
                      for i, (name, child) in enumerate(live.items())])
    chosen = F.array_min(draws)["child"]
    if all(not isinstance(child, Mapping) for child in live.values()):
        return F.get(F.array(*below), chosen)
    # Each branch's draws are evaluated only where that branch was chosen.
    shard = F.when(chosen == 0, below[0])
    for i, inner in enumerate(below[1:], start=1):
        shard = shard.when(chosen == i, inner)
    return shard


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its size in bytes plus
    one, the text's CRC-32, its shard, its place in the shard and, with a
    ``grown`` tree, its shard after the growth.

    A null text counts as no bytes (size 1, CRC-32 0).  Repeated rows share a
    shard and take separate slots.  Other columns are ignored.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    rows = docs.select(
        key, (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, tree).cast("int").alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    numbered = number_rows(rows, "shard", ["doc_id", "text_crc32"], cells_for(docs.count()), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard",
                           F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 16 equal shards, and where each goes when a 17th is added."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return shard_documents(docs, shard_tree(16), shard_tree(17))
