"""Per-minute box scores, fatigue profiles and teammate-combination scoring.

All of them read player-play rows (one row per play and on-court player with
``stint``, ``minute_cat`` and the play's shot flags).  Groupings are plain
``groupBy`` aggregates, so Spark combines partial sums map-side before the
shuffle and a player or team with a large share of rows costs no single task
more than its partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.columns import in_values, safe_ratio

SHOTS = ("2pt", "3pt", "ft")
MEASURES = ("rebounds", "2pt_made", "3pt_made", "ft_made")
_MEASURE_SOURCE = {"rebounds": "total_rebounds", "2pt_made": "total_2pt_made",
                   "3pt_made": "total_3pt_made", "ft_made": "total_ft_made"}

ACTOR = "actor"
ON_COURT = "on_court"


def actor_rows(player_plays: DataFrame) -> DataFrame:
    """Player-play rows where the player is the one acting."""
    return player_plays.where(F.col("player") == F.col("player1"))


def minute_box_score(player_plays: DataFrame, scope: str = ACTOR) -> DataFrame:
    """Per (player, game, stint, stint minute): rebounds and made, attempted
    and ratio of twos, threes and free throws.

    ``scope='actor'`` counts the player's own actions; ``'on_court'`` counts
    everything either team does while the player is on court.  A NULL minute
    is its own group; minutes without a row are absent, not zero.
    """
    if scope not in (ACTOR, ON_COURT):
        raise ValueError(f"scope must be {ACTOR!r} or {ON_COURT!r}")
    rows = actor_rows(player_plays) if scope == ACTOR else player_plays
    aggs = [F.coalesce(F.sum(F.col("is_rebound").cast("long")), F.lit(0)).alias("total_rebounds")]
    for shot in SHOTS:
        flag = F.col(f"is_{shot}_made").cast("long")
        aggs += [F.coalesce(F.sum(flag), F.lit(0)).alias(f"total_{shot}_made"),
                 F.count(flag).alias(f"total_{shot}_attempt")]
    box = rows.groupBy("player", "game_id", "stint", "minute_cat").agg(*aggs)
    ordered = ["player", "game_id", "stint", "minute_cat", "total_rebounds"]
    for shot in SHOTS:
        box = box.withColumn(f"perc_{shot}_made",
                             safe_ratio(f"total_{shot}_made", f"total_{shot}_attempt"))
        ordered += [f"total_{shot}_made", f"total_{shot}_attempt", f"perc_{shot}_made"]
    return box.select(*ordered)


def _profile(box: DataFrame, keys: Sequence[str], min_games: int) -> DataFrame:
    aggs = [F.count("*").alias("n")]
    for m in MEASURES:
        src = F.col(_MEASURE_SOURCE[m]).cast("double")
        aggs += [F.avg(src).alias(f"mean_{m}"), F.stddev_samp(src).alias(f"sd_{m}")]
    return box.groupBy(*keys).agg(*aggs).where(F.col("n") >= min_games)


def stint_minute_profile(box: DataFrame, min_games: int = 9) -> DataFrame:
    """Across games, mean and sample deviation of output per (player, stint,
    stint minute), keeping groups seen in at least ``min_games`` player-games."""
    return _profile(box, ["player", "stint", "minute_cat"], min_games)


def with_active_minute(box: DataFrame) -> DataFrame:
    """Number each player-game's box rows 1..k by (stint, minute, NULL last).

    This counts active minutes, not time played.  The window is one
    player-game, a bounded group.
    """
    order = (Window.partitionBy("player", "game_id")
             .orderBy(F.col("stint").asc_nulls_last(), F.col("minute_cat").asc_nulls_last()))
    return box.withColumn("total_minutes_game", F.row_number().over(order).cast("long"))


def game_minute_profile(box: DataFrame, min_games: int = 10) -> DataFrame:
    """Output by the k-th active minute of a player's game, across games."""
    return _profile(with_active_minute(box), ["player", "total_minutes_game"], min_games)


def fatigue_report(player_plays: DataFrame) -> DataFrame:
    """The four fatigue profiles in one table: own output (``scope`` actor) and everything
    that happens while on court (on_court), by minute of the stint and by active minute
    of the game (``profile`` stint and game, the latter without a ``stint``)."""
    reports = []
    for scope in (ACTOR, ON_COURT):
        box = minute_box_score(player_plays, scope)
        for name, profile, minute in (("stint", stint_minute_profile(box), "minute_cat"),
                                      ("game", game_minute_profile(box).withColumn("stint", F.lit(None).cast("long")), "total_minutes_game")):
            values = ["n"] + [f"{kind}_{m}" for m in MEASURES for kind in ("mean", "sd")]
            reports.append(profile.select(F.lit(scope).alias("scope"), F.lit(name).alias("profile"), "player", "stint",
                                          F.col(minute).cast("long").alias("minute"), *values))
    return reduce(DataFrame.unionByName, reports)


def players_of_teams(player_plays: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Distinct players seen on a listed team's side."""
    on_team = (((F.col("side") == "Home") & in_values("home_team", teams))
               | ((F.col("side") == "Away") & in_values("away_team", teams)))
    return player_plays.where(on_team).select("player").distinct()


def top_actors(plays: DataFrame, team: str, k: int = 3) -> list[str]:
    """The ``k`` players with most plays as actor for ``team``, ties by name.

    A top-k report: only ``k`` names reach the driver.
    """
    rows = (plays.where(F.col("team1") == team)
            .groupBy(F.col("player1").alias("player")).count()
            .orderBy(F.col("count").desc(), F.col("player").asc())
            .limit(k).collect())
    return [r["player"] for r in rows]


def combination_label(focus: Sequence[tuple[str, str]]) -> F.Column:
    """Which of three tagged focus players are among the ten on court.

    ``focus`` is ``[(tag, name), ...]`` for three players.  Presence is exact
    membership of the name in either lineup.
    """
    if len(focus) != 3:
        raise ValueError("exactly three focus players are needed")
    (ta, a), (tb, b), (tc, c) = focus

    def present(name: str) -> F.Column:
        return (F.coalesce(F.array_contains("lineup_home", name), F.lit(False))
                | F.coalesce(F.array_contains("lineup_away", name), F.lit(False)))

    pa, pb, pc = present(a), present(b), present(c)
    return (F.when(pa & pb & pc, "Big 3")
            .when(pa & pb, f"{ta} + {tb}")
            .when(pa & pc, f"{ta} + {tc}")
            .when(pb & pc, f"{tb} + {tc}")
            .when(pa, f"{ta} only")
            .when(pb, f"{tb} only")
            .when(pc, f"{tc} only")
            .otherwise("None"))


def with_combination(plays: DataFrame, focus: Sequence[tuple[str, str]]) -> DataFrame:
    """Label each play (or player-play) by the focus players on court."""
    return plays.withColumn("combination", combination_label(focus))


def combination_scoring(player_plays: DataFrame, players: Sequence[str],
                        by_stint: bool = False) -> DataFrame:
    """Points a listed player scores per (game, combination, stint minute).

    Rows must carry ``combination``.  Without ``by_stint`` minute k of
    several stints adds up; with it each stint's minutes stay apart.
    """
    keys = ["player", "game_id", "combination"] + (["stint"] if by_stint else []) + ["minute_cat"]
    rows = actor_rows(player_plays).where(in_values("player", players))
    made = {s: F.coalesce(F.sum(F.col(f"is_{s}_made").cast("long")), F.lit(0)) for s in SHOTS}
    return (rows.groupBy(*keys)
            .agg(made["2pt"].alias("total_2pt_made"), made["3pt"].alias("total_3pt_made"),
                 made["ft"].alias("total_ft_made"))
            .withColumn("total_pts_scored", 2 * F.col("total_2pt_made")
                        + 3 * F.col("total_3pt_made") + F.col("total_ft_made")))


def trim_outliers(df: DataFrame, column: str, below: float) -> DataFrame:
    """Keep rows whose ``column`` is strictly below ``below``."""
    return df.where(F.col(column) < below)


def player_game_totals(box: DataFrame) -> DataFrame:
    """A player's own made shots, attempts, rebounds and points per game."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return (box.groupBy("player", "game_id")
            .agg(total("total_rebounds").alias("rebounds"),
                 total("total_2pt_made").alias("made_2pt"),
                 total("total_2pt_attempt").alias("attempts_2pt"),
                 total("total_3pt_made").alias("made_3pt"),
                 total("total_3pt_attempt").alias("attempts_3pt"),
                 total("total_ft_made").alias("made_ft"),
                 total("total_ft_attempt").alias("attempts_ft"))
            .withColumn("points", 2 * F.col("made_2pt") + 3 * F.col("made_3pt") + F.col("made_ft")))


def player_photo_lookup(players: DataFrame, names: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Photo address per requested name, matched exactly by code points.

    ``names`` has one column ``name``.  A name shared by two players gives
    two rows; an unmatched name one row of NULLs.  The player dictionary is
    broadcast only after its row count is checked against ``broadcast_rows``;
    above that the join shuffles both sides.
    """
    dictionary = players.select(F.col("player").alias("name"), "player_id", "photo_url")
    if dictionary.count() <= broadcast_rows:
        dictionary = F.broadcast(dictionary)
    return names.join(dictionary, "name", "left").select("name", "player_id", "photo_url")
