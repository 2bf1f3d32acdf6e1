"""Names of the feed against the player dictionary."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _plain(names: pd.Series) -> pd.Series:
    def plain(name: str) -> str:
        return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", name).lower().split()))
    return names.map(plain, na_action="ignore")


def plain_name(column: str) -> Column:
    """The name without differences in case, white space and composed letters."""
    return F.pandas_udf(_plain, StringType())(column)


def resolve_players(play_by_play: DataFrame, players: DataFrame) -> DataFrame:
    """The dictionary id of every (``player``, ``team``) in the feed.

    A name matches the dictionary's if they are equal but for case, white space and
    the way accented letters are stored.  ``candidates`` rows match.  One
    candidate is taken whatever its team (``match`` is ``name``); of several, the
    only one of the same team (``team``), or none (``ambiguous``).  Names unknown to
    the dictionary have match ``none``.

    Each distinct pair is compared once; the feed itself only passes through a
    distinct count.
    """
    named = F.array(*[F.struct(F.col(f"player{i}").alias("player"), F.col(f"team{i}").alias("team")) for i in (1, 2, 3)])
    seen = play_by_play.select(F.inline(named)).where(F.col("player").isNotNull()).distinct()
    entries = players.where(F.col("player").isNotNull()).select(plain_name("player").alias("name"), "player_id", F.col("team").alias("own_team"))
    same_team = F.col("own_team") == F.col("team")
    found = (seen.withColumn("name", plain_name("player")).join(entries, "name", "left").groupBy("player", "team")
             .agg(F.count("player_id").alias("candidates"), F.max("player_id").alias("only"),
                  F.count_if(same_team).alias("of_team"), F.max(F.when(same_team, F.col("player_id"))).alias("only_of_team")))
    match = (F.when(F.col("candidates") == 0, "none").when(F.col("candidates") == 1, "name")
             .when(F.col("of_team") == 1, "team").otherwise("ambiguous"))
    return (found.withColumn("match", match)
            .select("player", "team", "candidates", "match",
                    F.when(F.col("match") == "name", F.col("only")).when(F.col("match") == "team", F.col("only_of_team")).alias("player_id")))
