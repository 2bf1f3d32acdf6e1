"""What players change: adjusted plus-minus and the effect of each teammate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions import ridge
from courtflow.functions.columns import safe_ratio
from courtflow.sources.store import cut_lineage


def own_points() -> Column:
    """Points of the acting player on a play."""
    def made(shot: str) -> Column:
        return F.coalesce(F.col(f"is_{shot}_made"), F.lit(0))
    return (2 * made("2pt") + 3 * made("3pt") + made("ft")).cast("long")


# -- adjusted plus-minus --------------------------------------------------------

def adjusted_plus_minus(runs: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Each player's rating: the home margin per 100 plays that they add to a lineup, with
    everybody else on court accounted for.

    ``runs`` are lineup runs with their points.  The margin of a run is explained by a
    constant for playing at home plus the ratings of the home lineup minus those of
    the away lineup.  Squared errors count by the run's plays, and ``penalty`` times
    the squared ratings is added, which draws players with few plays towards 0.  A
    name on both sides cancels out.  Without players there are no rows.

    Each run adds at most a product for each pair of its players.  These are summed
    per pair before the shuffle, so the equations grow with the players, not
    with the games.
    """
    signed = F.concat(F.transform("lineup_home", lambda p: F.struct(p.alias("player"), F.lit(1).alias("sign"))),
                      F.transform("lineup_away", lambda p: F.struct(p.alias("player"), F.lit(-1).alias("sign"))))
    margin = 100.0 * (F.col("home_points") - F.col("away_points"))           # times plays / plays
    weighted = runs.select("plays", margin.alias("margin"), signed.alias("signed"),
                           F.array_distinct(F.concat("lineup_home", "lineup_away")).alias("names"))
    players = cut_lineage(weighted.select("plays", F.explode("names").alias("player")).groupBy("player")
                          .agg(F.sum("plays").alias("plays")))
    names = [row["player"] for row in players.select("player").orderBy("player").collect()]
    if not names:
        return players.selectExpr("player", "plays", "cast(null as double) rating", "cast(null as double) home_advantage")

    # The constant stands as an unknown without a name in every run.
    home = F.array(F.struct(F.lit(None).cast("string").alias("player"), F.lit(1).alias("sign")))
    terms = weighted.select("plays", "margin", F.concat("signed", home).alias("terms"))
    pairs = (terms.select("plays", "terms", F.inline("terms"))
             .select("plays", F.col("player").alias("a"), F.col("sign").alias("sign_a"), F.inline("terms"))
             .groupBy("a", F.col("player").alias("b")).agg(F.sum(F.col("plays") * F.col("sign_a") * F.col("sign")).alias("value")))
    right = (terms.select("margin", F.inline("terms")).groupBy("player").agg(F.sum(F.col("margin") * F.col("sign")).alias("value")))
    numbers = players.sparkSession.createDataFrame([*zip(names, range(len(names))), (None, len(names))], "name string, number long")
    products = cut_lineage(
        pairs.join(numbers.select(F.col("name").alias("a_name"), F.col("number").alias("i")), F.col("a").eqNullSafe(F.col("a_name")))
        .join(numbers.select(F.col("name").alias("b_name"), F.col("number").alias("j")), F.col("b").eqNullSafe(F.col("b_name")))
        .select("i", "j", F.col("value").cast("double").alias("value")).where("value != 0"))
    targets = np.zeros(len(names) + 1)
    for row in right.join(numbers, F.col("player").eqNullSafe(F.col("name"))).select("number", "value").collect():
        targets[row["number"]] = row["value"]
    *ratings, advantage = ridge.solve(products, targets, np.append(np.full(len(names), float(penalty)), 0.0)).tolist()
    rated = players.sparkSession.createDataFrame(list(zip(names, ratings)), "player string, rating double")
    return players.join(rated, "player").select("player", "plays", "rating", F.lit(advantage).alias("home_advantage"))


# -- teammates ------------------------------------------------------------------

def lineup_totals(plays: DataFrame) -> DataFrame:
    """Per lineup run: both lineups, the number of plays, and the acting players' points
    as ``scored``, a map from name to points."""
    run = ["game_id", "home_team", "away_team", "lineup_stint"]
    actors = (plays.groupBy(*run, "player1")
              .agg(F.first("lineup_home").alias("lineup_home"), F.first("lineup_away").alias("lineup_away"),
                   F.count(F.lit(1)).alias("n"), F.sum(own_points()).alias("points")))
    return (actors.groupBy(*run)
            .agg(F.first("lineup_home").alias("lineup_home"), F.first("lineup_away").alias("lineup_away"),
                 F.sum("n").alias("plays"), F.map_from_entries(F.collect_list(F.struct("player1", "points"))).alias("scored")))


def teammate_effect(plays: DataFrame) -> DataFrame:
    """A player's own points per 100 plays with and without each teammate on court.

    One row per team and ordered pair (``player``, ``teammate``) that ever shares the
    court for the team.  Only games count in which both are on court for the team
    at some time.  Games without logs are left out.

    Lineups change rarely, so pairs are built once per lineup run and summed per
    game, where a player's pair with themselves holds their total.  All of that is
    keyed by game; only the pair totals of each game are shuffled.
    """
    both_sides = F.array(F.struct(F.col("home_team").alias("team"), F.col("lineup_home").alias("unit")),
                         F.struct(F.col("away_team").alias("team"), F.col("lineup_away").alias("unit")))
    # A game whose log names one team twice has one unit: everybody on court.
    one_team = F.array(F.struct(F.col("home_team").alias("team"), F.array_union("lineup_home", "lineup_away").alias("unit")))
    units = (lineup_totals(plays)
             .select("game_id", "plays", "scored",
                     F.inline(F.when(F.col("home_team") == F.col("away_team"), one_team).otherwise(both_sides)))
             .where(F.col("team").isNotNull()))
    together = (units.select("game_id", "team", "plays", "scored", "unit", F.explode("unit").alias("player"))
                .select("game_id", "team", "plays", F.coalesce(F.col("scored")[F.col("player")], F.lit(0)).alias("points"),
                        "player", F.explode("unit").alias("teammate"))
                .groupBy("game_id", "team", "player", "teammate").agg(F.sum("plays").alias("plays"), F.sum("points").alias("points")))
    # Everybody who played for the team in the game, with those they never met on court.
    team = Window.partitionBy("game_id", "team")
    totals = together.where(F.col("player") == F.col("teammate"))
    rosters = (totals.withColumn("roster", F.collect_list("player").over(team))
               .select("game_id", "team", "player", F.col("plays").alias("all_plays"), F.col("points").alias("all_points"),
                       F.explode("roster").alias("teammate"))
               .where(F.col("player") != F.col("teammate")))
    summed = (rosters.join(together, ["game_id", "team", "player", "teammate"], "left").na.fill(0, ["plays", "points"])
              .groupBy("team", "player", "teammate")
              .agg(F.sum("plays").alias("plays_with"), F.sum("points").alias("points_with"),
                   F.sum(F.col("all_plays") - F.col("plays")).alias("plays_without"),
                   F.sum(F.col("all_points") - F.col("points")).alias("points_without"))
              .where("plays_with > 0"))
    return summed.withColumn("change_per_100", 100 * (safe_ratio("points_with", "plays_with")
                                                      - safe_ratio("points_without", "plays_without")))
