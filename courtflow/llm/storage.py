"""Intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtflow.session import work_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; a lost executor costs a
    read, not a recomputation."""
    folder = work_root(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
