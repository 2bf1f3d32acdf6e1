"""Gapless row numbers inside groups of any size.

A window over a whole group would put a hot group into one task.  Here each
group is cut into cells by a hash of the row's key; rows are numbered inside
their cell and shifted by the sizes of the cells before it.  Only the small
(group, cell) count table is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 50_000
MIN_CELLS = 64


def cells_for(n_rows: int) -> int:
    return max(MIN_CELLS, -(-n_rows // ROWS_PER_CELL))


def number_rows(df: DataFrame, group: str, keys: Sequence[str], cells: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    The order follows a hash of ``keys``; rows equal in all keys may take each
    other's number.  A null group is a group of its own.
    """
    spread = df.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = (spread.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select(F.col(group).alias("_group"), F.col("_cell").alias("_of_cell"), "_offset"))
    inside = Window.partitionBy(group, "_cell").orderBy(*keys)
    return (spread.withColumn("_row", F.row_number().over(inside) - 1)
            .join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of_cell")))
            .withColumn(name, F.col("_row") + F.col("_offset"))
            .drop("_cell", "_row", "_group", "_of_cell", "_offset"))
