"""Plays, lineup runs, player-play rows, stints and stint minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions.columns import minute_bucket, minute_bucket_uniform

_RUN = Window.unboundedPreceding, Window.currentRow


def index_plays(events: DataFrame) -> DataFrame:
    """Keep events with an acting player and number them 1..m per game."""
    order = Window.partitionBy("game_id").orderBy("event_no")
    return (events.where(F.col("player1").isNotNull())
            .withColumn("play_no", F.row_number().over(order).cast("long")))


def global_play_index(plays: DataFrame, spark: SparkSession | None = None,
                      partitions: int | None = None) -> DataFrame:
    """One dense play id over all games, ordered by game id as text, then event.

    A distributed prefix sum: per-game play counts are range-partitioned by
    the text key and checkpointed (so partition ids stay fixed if a task is
    retried), each partition's running counts are computed locally, and the
    per-partition totals (one row per partition, a proven small bound) give
    the offsets.  No step gathers all games into one task.
    """
    spark = spark or plays.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_game = (plays.groupBy("game_id").agg(F.count("*").alias("_plays"))
                .withColumn("_key", F.col("game_id").cast("string")))
    ranged = (per_game.repartitionByRange(partitions, "_key")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    local = Window.partitionBy("_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_before", F.coalesce(F.sum("_plays").over(local), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_plays").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    game_offset = (with_local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                   .select("game_id", (F.col("_offset") + F.col("_before")).alias("_game_offset")))
    return (plays.join(game_offset, "game_id")
            .select("game_id", "event_no",
                    (F.col("_game_offset") + F.col("play_no")).cast("long").alias("global_play")))


def with_lineup_stints(plays: DataFrame) -> DataFrame:
    """Flag plays where the ten on court change, in play order, and number the runs.

    The flag belongs to the play, before it is exploded into player rows.
    """
    order = Window.partitionBy("game_id").orderBy("play_order")
    pair = F.struct("lineup_home", "lineup_away")
    prev = F.lag(pair).over(order)
    return (plays.withColumn("lineup_change", F.coalesce(pair != prev, F.lit(False)))
            .withColumn("lineup_stint",
                        F.sum(F.col("lineup_change").cast("long")).over(order.rowsBetween(*_RUN))))


def lineup_stint_scoring(plays: DataFrame) -> DataFrame:
    """Points for and against each ten-player run of a game."""
    return (plays.groupBy("game_id", "lineup_stint")
            .agg(F.min_by("lineup_home", "play_order").alias("lineup_home"),
                 F.min_by("lineup_away", "play_order").alias("lineup_away"),
                 F.count("*").alias("plays"),
                 F.min("game_secs").alias("first_secs"),
                 F.max("game_secs").alias("last_secs"),
                 F.sum(F.col("shot_home").cast("long")).alias("home_points"),
                 F.sum(F.col("shot_away").cast("long")).alias("away_points")))


def explode_players(plays: DataFrame) -> DataFrame:
    """One row per play and on-court player, tagged with the side.

    Every other column of the play is carried along, so per-play values
    (flags, clock, lineup run) are computed once before the tenfold growth.
    """
    tagged = F.concat(
        F.transform("lineup_home", lambda p: F.struct(F.lit("Home").alias("side"), p.alias("player"))),
        F.transform("lineup_away", lambda p: F.struct(F.lit("Away").alias("side"), p.alias("player"))))
    return plays.select("*", F.inline(tagged))


def with_player_stints(player_plays: DataFrame) -> DataFrame:
    """Stints of consecutive plays on court per (game, player) with their timing.

    A gap in ``play_no`` starts a new stint; stints run across period breaks.
    A stint ends at its last play, so its length is a lower bound.  A name on
    both sides of one game is one player, Home rows ordered first.
    """
    side_rank = F.when(F.col("side") == "Home", 0).otherwise(1)
    order = Window.partitionBy("game_id", "player").orderBy("play_no", side_rank)
    stint = Window.partitionBy("game_id", "player", "stint")
    subbed = F.coalesce(F.col("play_no") != F.lag("play_no").over(order) + 1, F.lit(False))
    return (player_plays
            .withColumn("player_subbed", subbed)
            .withColumn("stint", 1 + F.sum(F.col("player_subbed").cast("long"))
                        .over(order.rowsBetween(*_RUN)))
            .withColumns({"time_at_start": F.min("game_secs").over(stint),
                          "time_at_end": F.max("game_secs").over(stint)})
            .withColumn("time_stint_secs", F.col("time_at_end") - F.col("time_at_start"))
            .withColumn("time_stint_mins", F.col("time_stint_secs") / F.lit(60.0))
            .withColumn("time_since_start", F.col("game_secs") - F.col("time_at_start")))


def with_minute_buckets(player_plays: DataFrame, uniform: bool = False) -> DataFrame:
    """Stint minute of each player-play, irregular feed buckets or even ones."""
    bucket = minute_bucket_uniform if uniform else minute_bucket
    return player_plays.withColumn("minute_cat", bucket("time_since_start"))


ACTION_COLUMNS = ("event_no", "player1", "minute_cat", "is_rebound", "is_2pt_made", "is_3pt_made", "is_ft_made")


def stints_and_actions(player_plays: DataFrame) -> DataFrame:
    """The player rows that time on court and a player's own output need: every play on
    which the player acts, and one row for all other plays of a stint and side.

    About one row per play is left of ten, so jobs that read player rows more than
    once can keep these.  The number of plays in a stint is lost.
    """
    acts = F.col("player") == F.col("player1")
    return (player_plays.select("game_id", "player", "side", "stint", "time_stint_secs",
                                *[F.when(acts, F.col(c)).alias(c) for c in ACTION_COLUMNS])
            .distinct())


def player_minutes_played(player_plays: DataFrame) -> DataFrame:
    """Per (game, player, side): stints, summed stint seconds and plays."""
    per_stint = (player_plays.groupBy("game_id", "player", "side", "stint")
                 .agg(F.max("time_stint_secs").alias("_secs"), F.count("*").alias("_plays")))
    return (per_stint.groupBy("game_id", "player", "side")
            .agg(F.count("*").alias("stints"),
                 F.sum("_secs").alias("stint_secs"),
                 F.sum("_plays").alias("plays")))


def player_stint_summary(player_plays: DataFrame) -> DataFrame:
    """Per player over all games: games, stints, mean and longest stint."""
    stints = (player_plays.groupBy("game_id", "player", "side", "stint")
              .agg(F.max("time_stint_mins").alias("_mins")))
    return (stints.groupBy("player")
            .agg(F.count_distinct("game_id").alias("games"),
                 F.count("*").alias("stints"),
                 F.avg("_mins").alias("mean_stint_mins"),
                 F.max("_mins").alias("max_stint_mins"),
                 F.max("stint").alias("max_stint")))


def minute_bucket_coverage(player_plays: DataFrame) -> DataFrame:
    """Player-plays, distinct players and games per stint minute, NULL included."""
    return (player_plays.groupBy("minute_cat")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("player").alias("players"),
                 F.count_distinct("game_id").alias("games")))


def five_man_unit_scoring(runs: DataFrame, games: DataFrame) -> DataFrame:
    """Scoring of each team's five-player unit over all games.

    ``runs`` is :func:`lineup_stint_scoring` output (one row per ten-player
    run); each run counts once for the home five (points for = home points)
    and once for the away five (points for = away points).  Per (team,
    unit): games, runs, plays, points for and against, and the margin per
    100 plays.  Units are sorted name arrays; teams come from ``games``.

    Runs where not exactly five of a side's players are known have no unit;
    ``team_plays_without_unit`` says how many of the team's plays that leaves out.
    """
    sides = runs.join(games.select("game_id", "home_team", "away_team"), "game_id", "left")
    both = sides.select("game_id", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("lineup_home").alias("unit"),
                 F.col("plays").alias("plays"), F.col("home_points").alias("points_for"),
                 F.col("away_points").alias("points_against")),
        F.struct(F.col("away_team").alias("team"), F.col("lineup_away").alias("unit"),
                 F.col("plays").alias("plays"), F.col("away_points").alias("points_for"),
                 F.col("home_points").alias("points_against")))))
    incomplete = F.coalesce(F.size("unit") != 5, F.lit(True))
    left_out = F.sum(F.when(incomplete, F.col("plays")).otherwise(0)).over(Window.partitionBy("team"))
    return (both.groupBy("team", "unit")
            .agg(F.count_distinct("game_id").alias("games"), F.count("*").alias("runs"),
                 F.sum("plays").alias("plays"), F.sum("points_for").alias("points_for"),
                 F.sum("points_against").alias("points_against"))
            .withColumn("margin_per_100",
                        F.try_divide(100.0 * (F.col("points_for") - F.col("points_against")),
                                     F.col("plays").cast("double")))
            .withColumn("team_plays_without_unit", left_out).where(~incomplete))


def on_off_margin(player_plays: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """A team's scoring with each player on court versus off court, per season.

    Over plays (events with an acting player): for each (season, team,
    player) the plays, points for and against while the player is on court,
    the same with the player off court (the team's totals minus the on-court
    part), and the margin per 100 plays of each.  Team totals and on-court
    sums are both plain aggregates, so a team with many games adds partial
    sums, not rows, to the shuffle.
    """
    season = games.select("game_id", "season")
    home = F.col("side") == "Home"
    on = (player_plays.join(season, "game_id", "left")
          .select("season", F.when(home, F.col("home_team")).otherwise(F.col("away_team")).alias("team"),
                  "player",
                  F.when(home, F.col("shot_home")).otherwise(F.col("shot_away")).alias("pf"),
                  F.when(home, F.col("shot_away")).otherwise(F.col("shot_home")).alias("pa"))
          .groupBy("season", "team", "player")
          .agg(F.count("*").alias("plays_on"), F.sum("pf").cast("long").alias("for_on"),
               F.sum("pa").cast("long").alias("against_on")))
    team_rows = plays.join(season, "game_id", "left").select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("shot_home").alias("pf"),
                 F.col("shot_away").alias("pa")),
        F.struct(F.col("away_team").alias("team"), F.col("shot_away").alias("pf"),
                 F.col("shot_home").alias("pa")))))
    totals = (team_rows.groupBy("season", "team")
              .agg(F.count("*").alias("plays_all"), F.sum("pf").cast("long").alias("for_all"),
                   F.sum("pa").cast("long").alias("against_all")))
    both = on.join(totals, [on["season"].eqNullSafe(totals["season"]),
                            on["team"].eqNullSafe(totals["team"])], "left").select(
        on["season"], on["team"], "player", "plays_on", "for_on", "against_on",
        (F.col("plays_all") - F.col("plays_on")).alias("plays_off"),
        (F.col("for_all") - F.col("for_on")).alias("for_off"),
        (F.col("against_all") - F.col("against_on")).alias("against_off"))

    def per_100(pf: str, pa: str, n: str) -> F.Column:
        return F.try_divide(100.0 * (F.col(pf) - F.col(pa)), F.col(n).cast("double"))

    return (both.withColumn("margin_on_per_100", per_100("for_on", "against_on", "plays_on"))
            .withColumn("margin_off_per_100", per_100("for_off", "against_off", "plays_off"))
            .withColumn("on_off_diff", F.col("margin_on_per_100") - F.col("margin_off_per_100")))
