"""Starting lineups, substitution replay and the five on court per side.

Lineups are sorted string arrays; names are the player key and are kept
whole (commas included) and compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.columns import empty_strings, in_values, sorted_set

# Foul action codes that do not prove the fouler is on court (technical and
# similar fouls can be called on the bench).
BENCH_FOUL_ACTIONS = [10, 11, 16, 18, 25]

SUBSTITUTION = 8


def _side(team: str = "team1") -> F.Column:
    return F.when(F.col(team) == F.col("home_team"), "Home").otherwise("Away")


def _substitution_candidates(events: DataFrame) -> DataFrame:
    """Two rows per substitution: player1 leaving ('Out', pos 0) and player2
    entering ('In', pos 1), under the substituting team and its side."""
    subs = events.where(F.col("event_type") == SUBSTITUTION)
    return subs.select(
        "game_id", "period", "event_no", F.col("team1").alias("team"), _side().alias("side"),
        F.inline(F.array(
            F.struct(F.lit(0).alias("pos"), F.col("player1").alias("player"), F.lit("Out").alias("role")),
            F.struct(F.lit(1).alias("pos"), F.col("player2").alias("player"), F.lit("In").alias("role")),
        )))


def first_substitutions(events: DataFrame) -> DataFrame:
    """Each player's first substitution role per (game, period, team).

    The earliest substitution naming the player wins, 'Out' before 'In' on
    the same event.  Candidates with a NULL player form their own group.
    """
    first = Window.partitionBy("game_id", "period", "team", "player").orderBy("event_no", "pos")
    return (_substitution_candidates(events)
            .withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1)
            .select("game_id", "period", "team", "side", "player", "role", "event_no"))


def period_starters(events: DataFrame) -> DataFrame:
    """Players of each team on court when a period begins.

    Starters are players whose first substitution in the period takes them
    off, plus players named in a non-substitution event of the period (with
    a team) who are never substituted in it.  Bench-callable fouls are
    skipped.  A starter who never appears in an event is missed, so sizes are
    not forced to five.

    Every event yields its candidates in one generator (substitutions their
    Out and In rows, other events their named players) and a single
    aggregate per (game, period, team, player) decides, so no union or
    anti-join is needed and the events' ``game_id`` partitioning is kept.
    """
    et = F.col("event_type")
    sub_type = "struct<event_no:bigint,pos:int,role:string>"

    def candidate(player: str, team: str, sub: F.Column | None) -> F.Column:
        return F.struct(F.col(player).alias("player"), F.col(team).alias("team"),
                        (sub if sub is not None else F.lit(None).cast(sub_type)).alias("sub"),
                        F.lit(sub is None).alias("named"))

    def sub_of(pos: int, role: str) -> F.Column:
        return F.struct(F.col("event_no").alias("event_no"), F.lit(pos).alias("pos"),
                        F.lit(role).alias("role"))

    from_sub = F.array(candidate("player1", "team1", sub_of(0, "Out")),
                       candidate("player2", "team1", sub_of(1, "In")))
    from_play = F.array(candidate("player1", "team1", None), candidate("player2", "team2", None),
                        candidate("player3", "team3", None))
    bench_foul = (et == 6) & in_values("action_type", BENCH_FOUL_ACTIONS)
    candidates = (F.when(et == SUBSTITUTION, from_sub)
                  .when(~bench_foul, from_play)
                  .otherwise(F.array().cast("array<struct<player:string,team:string,sub:"
                                            + sub_type + ",named:boolean>>")))
    rows = (events.select("game_id", "period", "home_team", F.inline(candidates))
            .where(~F.col("named") | (F.col("player").isNotNull() & F.col("team").isNotNull())))
    decided = (rows.groupBy("game_id", "period", "team", "player")
               .agg(F.min("sub").alias("first_sub"),
                    F.max("named").alias("named"),
                    F.max("home_team").alias("home_team")))
    starter = ((F.col("first_sub.role") == "Out")
               | (F.col("first_sub").isNull() & F.col("named")))
    return decided.where(starter).select("game_id", "period", "team", _side("team").alias("side"),
                                         "player")


def period_starters_wide(starters: DataFrame) -> DataFrame:
    """Both sides' starting lineups per (game, period) as sorted arrays."""
    return (starters.groupBy("game_id", "period")
            .agg(sorted_set(F.collect_set(F.when(F.col("side") == "Home", F.col("player"))))
                 .alias("home_starters"),
                 sorted_set(F.collect_set(F.when(F.col("side") == "Away", F.col("player"))))
                 .alias("away_starters"))
            .withColumns({"home_size": F.size("home_starters"),
                          "away_size": F.size("away_starters")}))


def substitution_lineups(events: DataFrame, starters: DataFrame) -> DataFrame:
    """A team's lineup just before and after each substitution.

    Per (game, period, team) the substitutions are replayed in event order
    from the period's starters: after = (before + player2) - player1, as a
    set.  The replay is one ordered fold per team-period (a bounded handful
    of substitutions), so it costs one pass and no self-join.
    """
    subs = (events
            .where((F.col("event_type") == SUBSTITUTION)
                   & ((F.col("team1") == F.col("home_team")) | (F.col("team1") == F.col("away_team"))))
            .select("game_id", "period", F.col("team1").alias("team"), _side().alias("side"),
                    "event_no", F.col("player2").alias("p_in"), F.col("player1").alias("p_out")))
    starting = (starters.groupBy("game_id", "period", "team")
                .agg(sorted_set(F.collect_set("player")).alias("starting")))
    grouped = (subs.groupBy("game_id", "period", "team")
               .agg(F.array_sort(F.collect_list(F.struct("event_no", "side", "p_in", "p_out")))
                    .alias("subs")))

    def step(acc, s):
        after = sorted_set(F.array_except(F.array_union(acc["cur"], F.array(s["p_in"])),
                                          F.array(s["p_out"])))
        return F.struct(after.alias("cur"), F.array_append(acc["out"], F.struct(
            s["event_no"].alias("event_no"), s["side"].alias("side"),
            acc["cur"].alias("lineup_before"), after.alias("lineup_after"))).alias("out"))

    init = F.struct(F.coalesce(F.col("starting"), empty_strings()).alias("cur"),
                    F.array().cast("array<struct<event_no:bigint,side:string,"
                                   "lineup_before:array<string>,lineup_after:array<string>>>")
                    .alias("out"))
    return (grouped.join(starting, ["game_id", "period", "team"], "left")
            .select("game_id", "period", "team",
                    F.inline(F.aggregate("subs", init, step)["out"]))
            .select("game_id", "event_no", "period", "team", "side",
                    "lineup_before", "lineup_after"))


def with_lineups(events: DataFrame, starters_wide: DataFrame, sub_lineups: DataFrame) -> DataFrame:
    """Attach both sides' five on court to every event.

    Within (game, period) in event order each side takes its starters on the
    period's first event (even when that event is a substitution), its
    lineup after each of its own substitutions, and otherwise the nearest
    earlier value.  A side without starters is unknown, and empty, until its
    first substitution.
    """
    wide = starters_wide.select(
        "game_id", "period",
        F.when(F.size("home_starters") > 0, F.col("home_starters")).alias("_home_start"),
        F.when(F.size("away_starters") > 0, F.col("away_starters")).alias("_away_start"))
    after = sub_lineups.select("game_id", "event_no", F.col("side").alias("_sub_side"),
                               F.col("lineup_after").alias("_after"))
    period = Window.partitionBy("game_id", "period")
    back = period.orderBy("event_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("event_no") == F.min("event_no").over(period)

    def side_value(start: str, side: str) -> F.Column:
        return (F.when(first & F.col(start).isNotNull(), F.col(start))
                .when(F.col("_sub_side") == side, F.col("_after")))

    filled = (events
              .join(wide, ["game_id", "period"], "left")
              .join(after, ["game_id", "event_no"], "left")
              .withColumns({"_home_val": side_value("_home_start", "Home"),
                            "_away_val": side_value("_away_start", "Away")}))
    fill = {}
    for side in ("home", "away"):
        val = F.col(f"_{side}_val")
        fill[f"lineup_{side}"] = F.coalesce(F.last(val, True).over(back), empty_strings())
    return (filled.withColumns(fill)
            .drop("_home_start", "_away_start", "_sub_side", "_after", "_home_val", "_away_val"))


def lineup_size_check(events_with_lineups: DataFrame) -> DataFrame:
    """Events whose inferred lineup does not have exactly five on a side."""
    return (events_with_lineups
            .select("game_id", "event_no", "period",
                    F.size("lineup_home").alias("home_size"),
                    F.size("lineup_away").alias("away_size"))
            .where((F.col("home_size") != 5) | (F.col("away_size") != 5)))
