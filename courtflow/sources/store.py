"""Lineage cuts and stored tables.

``cut_lineage`` writes an intermediate result to the cluster's reliable
checkpoint folder.  The checkpointed frame keeps its hash partitioning, so
several downstream branches read one shuffled copy instead of re-running the
scan and shuffle each, and a lost executor costs a re-read, not a recompute
of the whole lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from courtflow.session import checkpoint_dir, fixed_partitioning


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder; without one, persist it instead.

    Planned with a fixed partitioning, so the result keeps its hash
    partitioning for later joins and windows.  The eager checkpoint runs the
    plan once and writes its partitions as they are computed.
    """
    spark = df.sparkSession
    with fixed_partitioning(spark):
        if not checkpoint_dir(spark):
            held = df.persist(StorageLevel.MEMORY_AND_DISK)
            held.count()
            return held
        return df.checkpoint(eager=True)
