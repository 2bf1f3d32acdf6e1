"""Scans of the input tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).  Scans
use the declared schemas; filters placed on the result reach the Parquet
reader as pushed filters, and unused columns are never decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables by name with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def read_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_logs")


def read_play_by_play(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_by_play")


def read_players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")
