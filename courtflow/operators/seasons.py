"""Teams and players over seasons: possessions, clutch play, rest and printed totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.columns import safe_ratio
from courtflow.operators.impact import own_points

SHOT_TYPES = (1, 2)
TECHNICAL_FREE_THROW = 16


def side_team() -> Column:
    return F.when(F.col("side") == "Home", F.col("home_team")).otherwise(F.col("away_team"))


def possession_ratings(events: DataFrame, games: DataFrame) -> DataFrame:
    """Points per 100 possessions that each team scores and allows in a season.

    A possession is an unbroken run of ball events (shots, rebounds, turnovers and free
    throws but technical ones) of one team within a period.  Games whose logs are
    missing or name one team twice are left out.  Possessions are counted per game,
    which needs no shuffle of the events.
    """
    ball = ((F.col("event_type").isin(1, 2, 4, 5)
             | ((F.col("event_type") == 3) & ~F.col("action_type").eqNullSafe(TECHNICAL_FREE_THROW)))
            & ((F.col("team1") == F.col("home_team")) | (F.col("team1") == F.col("away_team"))))
    earlier = (Window.partitionBy("game_id", "period").orderBy("event_no").rowsBetween(Window.unboundedPreceding, -1))
    before = F.last(F.when(ball, F.col("team1")), ignorenulls=True).over(earlier)
    starts = F.coalesce(ball & ~before.eqNullSafe(F.col("team1")), F.lit(False))
    per_game = (events.where(F.col("home_team") != F.col("away_team")).withColumn("starts", starts)
                .groupBy("game_id", "home_team", "away_team")
                .agg(F.count_if(F.col("starts") & (F.col("team1") == F.col("home_team"))).alias("home"),
                     F.count_if(F.col("starts") & (F.col("team1") == F.col("away_team"))).alias("away"),
                     F.sum("shot_home").alias("home_points"), F.sum("shot_away").alias("away_points")))

    def view(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(own).alias("p"), F.col(f"{own}_points").alias("s"),
                        F.col(other).alias("op"), F.col(f"{other}_points").alias("os"))

    return (per_game.join(games.select("game_id", "season"), "game_id")
            .select("season", F.inline(F.array(view("home", "away"), view("away", "home"))))
            .groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("p").alias("possessions"), F.sum("s").alias("points"),
                 F.sum("op").alias("opponent_possessions"), F.sum("os").alias("opponent_points"))
            .withColumns({"offence": 100 * safe_ratio("points", "possessions"),
                          "defence": 100 * safe_ratio("opponent_points", "opponent_possessions")}))


def clutch_performance(on_court: DataFrame, secs: int = 300, margin: int = 5) -> DataFrame:
    """Each player's plays, scoring, shooting and team margin late in close games
    (``clutch``: from the fourth period on, at most ``secs`` left, a lead of at most
    ``margin``) and in the rest of the time.  Games without logs are left out."""
    clutch = ((F.col("period") >= 4) & (60 * F.col("minutes_left") + F.col("seconds_left") <= secs)
              & F.col("margin_before_home").between(-margin, margin))
    own = F.coalesce(F.col("player1") == F.col("player"), F.lit(False))
    lead = F.col("shot_home") - F.col("shot_away")
    return (on_court.select(side_team().alias("team"), "player", clutch.alias("clutch"), "event_type", own.alias("own"),
                            own_points().alias("scored"), F.when(F.col("side") == "Home", lead).otherwise(-lead).alias("lead"))
            .where(F.col("team").isNotNull()).groupBy("team", "player", "clutch")
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(F.when(F.col("own"), F.col("scored")).otherwise(0)).alias("points"),
                 F.count_if(F.col("own") & F.col("event_type").isin(*SHOT_TYPES)).alias("attempts"),
                 F.count_if(F.col("own") & (F.col("event_type") == 1)).alias("made"), F.sum("lead").alias("margin"))
            .withColumns({"points_per_100": 100 * safe_ratio("points", "plays"), "made_rate": safe_ratio("made", "attempts"),
                          "margin_per_100": 100 * safe_ratio("margin", "plays")}))


def rest_effect(minutes: DataFrame, totals: DataFrame, game_logs: DataFrame, games: DataFrame) -> DataFrame:
    """Playing time, scoring and shooting by days of rest (3 stands for more as well) since
    the player's last game for the team in the season; null for the first one.

    ``minutes`` are seconds on court per game, player and side.  Games without logs
    are left out, and a player's games with the name on both sides.
    """
    dates = game_logs.groupBy("game_id").agg(F.min_by("game_date", "ingest_seq").alias("game_date"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("game_id", "player"))
    day = F.unix_date("game_date")
    earlier = Window.partitionBy("season", "team", "player").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    played = (minutes.withColumn("sides", alone).where("sides = 1")
              .join(games.join(dates, "game_id"), "game_id").join(totals, ["game_id", "player"], "left")
              .select("season", side_team().alias("team"), "player", "stint_secs", day.alias("day"),
                      F.coalesce("points", F.lit(0)).alias("points"),
                      F.coalesce(F.col("attempts_2pt") + F.col("attempts_3pt"), F.lit(0)).alias("attempts"),
                      F.coalesce(F.col("made_2pt") + F.col("made_3pt"), F.lit(0)).alias("made"))
              .withColumn("rest_days", F.col("day") - F.max("day").over(earlier) - 1))
    rested = F.when(F.col("rest_days") > 3, 3).otherwise(F.col("rest_days")).cast("int")
    sums = (played.withColumn("rest_days", rested).groupBy("team", "player", "rest_days")
            .agg(F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for c in ("stint_secs", "points", "attempts", "made")]))
    career = Window.partitionBy("team", "player")                    # at most five rows each
    overall = 2160 * safe_ratio(F.sum("points").over(career), F.sum("stint_secs").over(career))
    return (sums.withColumns({"points_per_36": 2160 * safe_ratio("points", "stint_secs"), "overall": overall})
            .withColumn("change_per_36", F.col("points_per_36") - F.col("overall")).drop("overall"))


def printed_totals_audit(events: DataFrame) -> DataFrame:
    """Counted points and rebounds of each player and game beside the running totals that
    the feed prints.  ``first_gap`` is the first event whose printed total differs from
    the count so far: an event before it is missing or wrong."""
    home = F.col("shot_home") > 0
    points = F.when(home | (F.col("shot_away") > 0), F.struct(
        F.lit("points").alias("measure"), F.when(home, F.col("shot_home")).otherwise(F.col("shot_away")).cast("long").alias("value"),
        F.regexp_extract(F.coalesce(F.when(home, F.col("home_text")).otherwise(F.col("away_text")), F.lit("")),
                         r"^.*?([0-9]+) PTS\)", 1).try_cast("long").alias("total")))
    form = r"REBOUND \(Off:([0-9]+) Def:([0-9]+)\)"
    text = F.when(F.col("home_text").rlike(form), F.col("home_text")).when(F.col("away_text").rlike(form), F.col("away_text"))
    both = F.regexp_extract(text, form, 1).try_cast("long") + F.regexp_extract(text, form, 2).try_cast("long")
    rebounds = F.when((F.col("event_type") == 4) & text.isNotNull(),
                      F.struct(F.lit("rebounds").alias("measure"), F.lit(1).cast("long").alias("value"), both.alias("total")))
    keys = ["game_id", "team", "player", "measure"]
    so_far = F.sum("value").over(Window.partitionBy(*keys).orderBy("event_no").rowsBetween(Window.unboundedPreceding, 0))
    return (events.where(F.col("player1").isNotNull())
            .select("game_id", "event_no", F.col("team1").alias("team"), F.col("player1").alias("player"),
                    F.explode(F.array_compact(F.array(points, rebounds))).alias("found"))
            .select("game_id", "event_no", "team", "player", "found.*").withColumn("so_far", so_far)
            .groupBy(*keys).agg(F.sum("value").alias("counted"), F.max("total").alias("printed"),
                                F.min(F.when(F.col("total") != F.col("so_far"), F.col("event_no"))).alias("first_gap")))
