"""Games, cleaned events, score, clock and per-event flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.columns import (
    has_text, in_values, not_in_values, pad_left, period_length_secs, period_start_secs,
)

EVENT_KEY = ["game_id", "event_no"]

CLEAN_EVENT_COLUMNS = [
    "game_id", "event_no", "ingest_seq", "raw_event_no", "event_type", "action_type",
    "period", "clock", "minutes_left", "seconds_left", "player1", "player2", "player3",
    "team1", "team2", "team3", "home_text", "away_text", "home_team", "away_team",
]

_RUN = Window.unboundedPreceding, Window.currentRow


def resolve_games(game_logs: DataFrame) -> DataFrame:
    """One row per game from the team-view logs.

    The game's earliest landed log row (smallest ``ingest_seq``) decides; later
    rows, including re-fetches that disagree, are ignored.  Home is the row's
    team when its location is exactly ``H`` and otherwise its opponent; away
    is the team when the location is exactly ``A`` and otherwise the opponent.
    """
    first = Window.partitionBy("game_id").orderBy("ingest_seq")
    return (game_logs
            .select("game_id", "ingest_seq", "season", "team", "opponent", "location")
            .withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1)
            .select(
                "game_id", "season",
                F.when(F.col("location") == "H", F.col("team"))
                 .otherwise(F.col("opponent")).alias("home_team"),
                F.when(F.col("location") == "A", F.col("team"))
                 .otherwise(F.col("opponent")).alias("away_team"),
            ))


def games_for_teams(games: DataFrame, teams: Sequence[str], seasons: Sequence[int]) -> DataFrame:
    """Games of the given seasons in which any listed team plays, either side."""
    return games.where(in_values("season", seasons)
                       & (in_values("home_team", teams) | in_values("away_team", teams)))


def clean_events(play_by_play: DataFrame, games: DataFrame,
                 partitions: int | None = None) -> DataFrame:
    """Deduplicate raw deliveries and number events in arrival order.

    Per (game, raw event number) the delivery with the smallest ``ingest_seq``
    survives, so re-sends and double deliveries vanish even when their text
    differs.  Survivors are numbered 1..n per game by ``ingest_seq`` as
    ``event_no``; the feed's own event numbers are never used for order.
    Home and away teams come from ``games`` (NULL for games without logs) and
    the clock text is padded to ``MM:SS``.

    The raw feed is hash-partitioned by ``game_id`` once here; every later
    per-game window and join reuses that partitioning.  The number of
    partitions is explicit (default ``spark.sql.shuffle.partitions``; the
    pipeline sizes it from the input) so that adaptive execution does not
    merge them: the per-game work grows tenfold when plays are exploded into
    player rows, after the shuffle sizes are measured.
    """
    n = partitions or int(play_by_play.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_game = play_by_play.repartition(n, "game_id")
    first_delivery = Window.partitionBy("game_id", "raw_event_no").orderBy("ingest_seq")
    arrival = Window.partitionBy("game_id").orderBy("ingest_seq")
    kept = (by_game
            .withColumn("_rn", F.row_number().over(first_delivery))
            .where(F.col("_rn") == 1)
            .drop("_rn")
            .withColumn("event_no", F.row_number().over(arrival).cast("long"))
            .withColumn("clock", pad_left("clock", 5, "0")))
    teams = games.select("game_id", "home_team", "away_team")
    return kept.join(teams, "game_id", "left").select(*CLEAN_EVENT_COLUMNS)


def _side_points(text: str) -> F.Column:
    t = F.col(text)
    et = F.col("event_type")
    return (F.when(t.isNull(), 0)
            .when((et == 3) & ~t.contains("MISS"), 1)
            .when((et == 1) & t.contains("3PT"), 3)
            .when(et == 1, 2)
            .otherwise(0))


def with_shot_points(events: DataFrame) -> DataFrame:
    """Points each side scores on the event, read from that side's text only."""
    return events.withColumns({"shot_home": _side_points("home_text"),
                               "shot_away": _side_points("away_text")})


def with_running_score(events: DataFrame) -> DataFrame:
    """Inclusive running points per side in ``event_no`` order."""
    w = Window.partitionBy("game_id").orderBy("event_no").rowsBetween(*_RUN)
    return events.withColumns({
        "pts_home": F.sum(F.col("shot_home").cast("long")).over(w),
        "pts_away": F.sum(F.col("shot_away").cast("long")).over(w),
    })


def with_game_clock(events: DataFrame) -> DataFrame:
    """Seconds elapsed in the game: 12-minute quarters, 5-minute overtimes."""
    left = F.col("minutes_left") * 60 + F.col("seconds_left")
    secs = period_start_secs("period") + period_length_secs("period") - left
    return events.withColumn("game_secs", secs.cast("long"))


def with_score_margin(events: DataFrame) -> DataFrame:
    """Home and away lead just before the event."""
    before = ((F.col("pts_home") - F.col("shot_home"))
              - (F.col("pts_away") - F.col("shot_away")))
    return events.withColumns({"margin_before_home": before.cast("long"),
                               "margin_before_away": (-before).cast("long")})


def with_sub_chances(events: DataFrame) -> DataFrame:
    """``can_sub`` = 1 on events after which a substitution is allowed:
    non-live-ball turnovers, fouls other than technical free-throw fouls,
    ejections other than action 4, kicked-ball violations and defensive or
    team rebounds (action 0 whose text does not say ``OFF:``)."""
    et, at = F.col("event_type"), F.col("action_type")
    text = F.upper(F.coalesce("home_text", "away_text"))
    allowed = (((et == 5) & not_in_values(at, [1, 2]))
               | ((et == 6) & not_in_values(at, [16]))
               | ((et == 11) & not_in_values(at, [4]))
               | ((et == 7) & in_values(at, [5]))
               | ((et == 4) & in_values(at, [0]) & text.isNotNull()
                  & ~F.coalesce(text.contains("OFF:"), F.lit(False))))
    return events.withColumn("can_sub", F.when(allowed, 1).otherwise(0))


def with_free_throw_order(events: DataFrame) -> DataFrame:
    """``play_order``: moves the later shots of a free-throw trip next to the first.

    Within (game, period, second) a second shot of two (action 12) anchors to
    the latest earlier first shot (action 11); a second or third shot of three
    (14, 15) to the latest earlier action 13.  Rows without such an earlier
    shot, and all other rows, anchor to themselves.  ``play_order`` ranks the
    game's events by (anchor, event_no).
    """
    same_second = (Window.partitionBy("game_id", "period", "game_secs")
                   .orderBy("event_no").rowsBetween(Window.unboundedPreceding, -1))
    is_ft = F.col("event_type") == 3
    first_of_two = F.max(F.when(is_ft & (F.col("action_type") == 11), F.col("event_no"))).over(same_second)
    first_of_three = F.max(F.when(is_ft & (F.col("action_type") == 13), F.col("event_no"))).over(same_second)
    anchor = (F.when(is_ft & (F.col("action_type") == 12), F.coalesce(first_of_two, F.col("event_no")))
              .when(is_ft & in_values("action_type", [14, 15]),
                    F.coalesce(first_of_three, F.col("event_no")))
              .otherwise(F.col("event_no")))
    order = Window.partitionBy("game_id").orderBy("anchor", "event_no")
    return (events.withColumn("anchor", anchor.cast("long"))
            .withColumn("play_order", F.row_number().over(order).cast("long")))


def with_adjusted_score(events: DataFrame) -> DataFrame:
    """Score in play order where a free-throw trip shows the score after its last shot.

    ``clock_key`` separates technical fouls at a period's opening second
    (12:00) from the play that follows; ``sub_window`` counts substitution
    chances so far within (game, period, clock_key).  Every row of a
    (game, period, clock_key, sub_window) group holding a free throw takes
    the running score at that group's last free throw in play order.
    """
    lower_home, lower_away = F.lower("home_text"), F.lower("away_text")
    technical = (F.coalesce(lower_home.contains("technical"), F.lit(False))
                 | F.coalesce(lower_away.contains("technical"), F.lit(False)))
    secs = F.col("game_secs").cast("double")
    clock_key = (F.when(F.col("clock") != "12:00", secs)
                 .when(technical, secs + 0.5)
                 .when(F.col("home_text").isNull() | F.col("away_text").isNull(), F.lit(None))
                 .otherwise(secs))
    in_play_order = Window.partitionBy("game_id").orderBy("play_order").rowsBetween(*_RUN)
    window_run = (Window.partitionBy("game_id", "period", "clock_key")
                  .orderBy("play_order").rowsBetween(*_RUN))
    group = Window.partitionBy("game_id", "period", "clock_key", "sub_window")
    last_ft = F.max_by(F.struct("run_home", "run_away"),
                       F.when(F.col("event_type") == 3, F.col("play_order"))).over(group)
    return (events
            .withColumn("clock_key", clock_key)
            .withColumn("sub_window", F.sum(F.col("can_sub").cast("long")).over(window_run))
            .withColumns({"run_home": F.sum(F.col("shot_home").cast("long")).over(in_play_order),
                          "run_away": F.sum(F.col("shot_away").cast("long")).over(in_play_order)})
            .withColumn("_last_ft", last_ft)
            .withColumns({
                "new_pts_home": F.coalesce(F.col("_last_ft.run_home"), F.col("run_home")),
                "new_pts_away": F.coalesce(F.col("_last_ft.run_away"), F.col("run_away")),
            })
            .drop("_last_ft"))


def with_play_flags(events: DataFrame) -> DataFrame:
    """Scoring and shot flags per event.

    The text is the home description, else the away one, so a home block
    text hides an away miss.  Three-point flags follow ``3PT`` in the text
    with no event-type test; the two-point flag is 1 for a made and 0 for a
    missed field goal otherwise; the free-throw flag is whether a free throw
    scored.  Flags that do not apply are NULL.
    """
    et = F.col("event_type")
    text = F.coalesce("home_text", "away_text")
    three = has_text(text, "3PT")
    scored = F.when((F.col("shot_home") > 0) | (F.col("shot_away") > 0), 1).otherwise(0)
    return (events
            .withColumn("text", text)
            .withColumn("score_change", scored)
            .withColumns({
                "is_3pt_made": F.when(three, F.col("score_change")).cast("int"),
                "is_2pt_made": F.when(~three & (et == 1), 1).when(~three & (et == 2), 0).cast("int"),
                "is_ft_made": F.when(et == 3, F.col("score_change")).cast("int"),
                "is_rebound": F.when((et == 4) & has_text("text", "REBOUND"), 1).otherwise(0),
            }))


def game_final_score(events: DataFrame) -> DataFrame:
    """Final points per side and number of periods for each game with events."""
    return (events.groupBy("game_id")
            .agg(F.max("home_team").alias("home_team"),
                 F.max("away_team").alias("away_team"),
                 F.sum(F.col("shot_home").cast("long")).alias("home_points"),
                 F.sum(F.col("shot_away").cast("long")).alias("away_points"),
                 F.max("period").alias("periods")))
