"""Scoring and fatigue: first against last minutes of stints, shot difficulty, what a minute
on court costs, and the minute after which scoring drops."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions import logistic
from courtflow.functions.columns import has_text, safe_ratio
from courtflow.operators.impact import own_points
from courtflow.sources.store import cut_lineage

MADE, MISSED = 1, 2
DRAWS = 4000                   # bootstrap draws: a quantile is off by 0.25 % of the draws at 2.5 %
LONG_STINT_SECS = 120


def shots(player_plays: DataFrame) -> DataFrame:
    """Player-plays on which the player shoots from the field, with ``made`` 1 or 0."""
    return (player_plays.where((F.col("player") == F.col("player1")) & F.col("event_type").isin(MADE, MISSED))
            .withColumn("made", F.when(F.col("event_type") == MADE, 1).otherwise(0)))


# -- first and last minutes -------------------------------------------------------

COUNTED = ("first_attempts", "first_made", "last_attempts", "last_made")


def _intervals(players: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the bootstrap interval to players with their ``kinds`` of stints.

    Stints with equal counts are alike, so that drawing n stints with replacement is
    one multinomial draw over their kinds.  The draws depend on the player's name only.
    """
    for part in players:
        lower, upper = [], []
        for name, kinds, delta in zip(part["player"], part["kinds"], part["delta"]):
            low = high = None
            if pd.notna(delta):
                table = np.array([[kind[c] for c in (*COUNTED, "n")] for kind in kinds], float)
                n = int(table[:, 4].sum())
                drawn = np.random.default_rng(crc32(name.encode())).multinomial(n, table[:, 4] / n, DRAWS) @ table[:, :4]
                with np.errstate(invalid="ignore", divide="ignore"):
                    deltas = drawn[:, 3] / drawn[:, 2] - drawn[:, 1] / drawn[:, 0]
                low, high = np.quantile(deltas[np.isfinite(deltas)], [0.025, 0.975])
            lower.append(low)
            upper.append(high)
        yield part.drop(columns="kinds").assign(lower=pd.array(lower, "Float64"), upper=pd.array(upper, "Float64"))


def stint_fatigue_delta(player_plays: DataFrame) -> DataFrame:
    """Change of the made-shot rate from the first to the last minute of a player's stints
    of over two minutes, with a 95% bootstrap interval over stints.

    ``delta`` is null if either minute has no attempts; draws without one are left
    out of the interval.  Stints reach Python as counts of alike stints, a short list
    for each player however many games there are.
    """
    is_shot = F.coalesce((F.col("player") == F.col("player1")) & F.col("event_type").isin(MADE, MISSED), F.lit(False))
    is_made = F.col("event_type") == MADE
    early = F.col("game_secs") <= F.col("time_at_start") + 60
    late = F.col("game_secs") >= F.col("time_at_end") - 60
    conditions = dict(zip(COUNTED, (is_shot & early, is_shot & early & is_made, is_shot & late, is_shot & late & is_made)))
    stints = (player_plays.where(F.col("time_stint_secs") > LONG_STINT_SECS).groupBy("game_id", "player", "stint")
              .agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()]))
    kinds = stints.groupBy("player", *COUNTED).agg(F.count(F.lit(1)).alias("n"))
    totals = (kinds.groupBy("player")
              .agg(F.sum("n").alias("stints"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in COUNTED],
                   F.sort_array(F.collect_list(F.struct(*COUNTED, "n"))).alias("kinds"))
              .withColumn("delta", safe_ratio("last_made", "last_attempts") - safe_ratio("first_made", "first_attempts")))
    columns = ", ".join(f"{c} long" for c in ("stints", *COUNTED))
    return (totals.select("player", "stints", *COUNTED, "delta", "kinds")
            .mapInPandas(_intervals, f"player string, {columns}, delta double, lower double, upper double"))


# -- difficulty -------------------------------------------------------------------

def with_description(shot_rows: DataFrame) -> DataFrame:
    """Add what the feed tells of a shot: ``distance`` in feet and whether it is a ``three``.

    Both come from the home text if it holds a distance (``24' ``), else from the away
    text; without a distance in either they are null.
    """
    def feet(text: str) -> F.Column:
        return F.regexp_extract(F.coalesce(text, F.lit("")), "([0-9]+)' ", 1).try_cast("long")

    described = F.when(feet("home_text").isNotNull(), F.col("home_text")).when(feet("away_text").isNotNull(), F.col("away_text"))
    return (shot_rows.withColumn("described", described)
            .withColumns({"distance": feet("described"), "three": F.when(F.col("described").isNotNull(), has_text("described", "3PT"))})
            .drop("described"))


def shot_difficulty_fatigue(player_plays: DataFrame) -> DataFrame:
    """Made shots per player and stint minute beside what such shots usually yield.

    A shot's usual rate is that of all shots of the same distance and kind; shots
    without a description are a class of their own.  Shots are counted per player,
    minute and class first, so that only these counts are shuffled.
    """
    counts = (with_description(shots(player_plays)).groupBy("player", "minute_cat", "distance", "three")
              .agg(F.count(F.lit(1)).alias("attempts"), F.sum("made").alias("made")))
    usual = (counts.groupBy(F.col("distance").alias("of_distance"), F.col("three").alias("of_three"))
             .agg((F.sum("made") / F.sum("attempts")).alias("rate")))
    return (counts.join(usual, F.col("distance").eqNullSafe(F.col("of_distance")) & F.col("three").eqNullSafe(F.col("of_three")))
            .groupBy("player", "minute_cat")
            .agg(F.sum("attempts").alias("attempts"), F.sum("made").alias("made"), F.sum(F.col("attempts") * F.col("rate")).alias("expected"))
            .select("player", "minute_cat", "attempts", "made", safe_ratio("made", "attempts").alias("made_rate"),
                    safe_ratio("expected", "attempts").alias("expected_rate")))


# -- cost of a minute ----------------------------------------------------------------

FATIGUE_TERMS = ("base", "stint_minutes", "game_minutes", "distance", "three")


def shots_with_minutes(player_plays: DataFrame) -> DataFrame:
    """One row per shot: ``player``, ``outcome`` (1 if made) and the values of the fatigue model.

    ``game_minutes`` counts the player's earlier stints too.  Games with the name on both
    sides are left out for that player.  Only shots travel to their stint, and one row
    per stint to its game.
    """
    is_shot = (F.col("player") == F.col("player1")) & F.col("event_type").isin(MADE, MISSED)
    shot = F.struct("event_type", "time_since_start", "home_text", "away_text")
    stints = (player_plays.groupBy("game_id", "player", "stint")
              .agg(F.min("side").alias("side"), F.max("side").alias("other_side"), F.max("time_stint_mins").alias("mins"),
                   F.collect_list(F.when(is_shot, shot)).alias("shots")))
    game = Window.partitionBy("game_id", "player")
    earlier = F.coalesce(F.sum("mins").over(game.orderBy("stint").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = (stints.withColumns({"earlier": earlier, "one_side": F.min("side").over(game) == F.max("other_side").over(game)})
              .where("one_side").select("player", "earlier", F.inline("shots")))
    minutes = F.col("time_since_start") / 60.0
    return with_description(placed).select(
        "player", (F.col("event_type") == MADE).cast("double").alias("outcome"), F.lit(1.0).alias("base"),
        minutes.alias("stint_minutes"), (minutes + F.col("earlier")).alias("game_minutes"),
        F.coalesce("distance", F.lit(0)).cast("double").alias("distance"),
        F.coalesce("three", F.lit(False)).cast("double").alias("three"))


def fatigue_model(player_plays: DataFrame) -> DataFrame:
    """How much each minute on court changes the log-odds of a made shot, with shooter,
    distance and kind of shot held equal.

    One row per term of the model with its ``std_error``, and one per shooter (term
    ``player``) with the shooter's number of ``shots``.  Without shots there are no rows.
    """
    terms, players = logistic.fit(cut_lineage(shots_with_minutes(player_plays)), "player", FATIGUE_TERMS)
    rows = [(row.term, None, int(players["n"].sum()), float(row.coefficient), float(row.std_error)) for row in terms.itertuples()]
    rows += [("player", row.player, int(row.n), float(row.coefficient), None) for row in players.itertuples()]
    return player_plays.sparkSession.createDataFrame(
        rows, "term string, player string, shots long, coefficient double, std_error double")


# -- peak minutes -----------------------------------------------------------------

def peak_minutes(player_plays: DataFrame) -> DataFrame:
    """How many minutes each player should play: the minute of the stint, and of the time on
    court in the game (``span``), after which the scoring rate drops most clearly.

    Of all splits into minutes before and after, the one counts whose rates explain most
    of the player's scoring; ties go to the earlier minute.  Without a split after
    which the player scores less, minute and rates are null.  Games with the name on both
    sides are left out for that player.

    Each stint becomes one row with its length and scoring plays first, so only a few
    rows per stint are spread over minutes.
    """
    own = (F.col("player") == F.col("player1")) & (own_points() > 0)
    stints = (player_plays.groupBy("game_id", "player", "stint")
              .agg(F.min("side").alias("side"), F.max("side").alias("other_side"), F.max("time_stint_secs").alias("secs"),
                   F.collect_list(F.when(own, F.struct(F.col("time_since_start").alias("at"), own_points().alias("points")))).alias("scored")))
    game = Window.partitionBy("game_id", "player")
    earlier = F.coalesce(F.sum("secs").over(game.orderBy("stint").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (stints.withColumns({"earlier": earlier, "one_side": F.min("side").over(game) == F.max("other_side").over(game)})
              .where("one_side")
              .select("player", "secs", "scored", F.inline(F.array(
                  F.struct(F.lit("stint").alias("span"), F.lit(0).cast("long").alias("start")),
                  F.struct(F.lit("game").alias("span"), F.col("earlier").alias("start"))))))
    # Minute k holds what lies after 60 (k - 1) seconds, up to 60 k.
    minutes = F.expr("""concat(
        transform(sequence(start div 60 + 1, greatest(start div 60 + 1, (start + secs + 59) div 60)), k -> named_struct(
            'minute', k, 'secs', greatest(0L, least(60 * k, start + secs) - greatest(60 * (k - 1), start)), 'points', 0L)),
        transform(scored, s -> named_struct('minute', greatest(1L, (start + s.at + 59) div 60), 'secs', 0L, 'points', s.points)))""")
    per_minute = (placed.select("span", "player", F.inline(minutes)).groupBy("span", "player", "minute")
                  .agg(F.sum("secs").alias("secs"), F.sum("points").alias("points")))
    player = Window.partitionBy("span", "player")
    so_far = player.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    splits = (per_minute.select("span", "player", "minute", F.sum("secs").over(so_far).alias("b"), F.sum("points").over(so_far).alias("pb"),
                                F.sum("secs").over(player).alias("all_secs"), F.sum("points").over(player).alias("all_points"))
              .withColumns({"a": F.col("all_secs") - F.col("b"), "pa": F.col("all_points") - F.col("pb")})
              .withColumn("drop", (F.col("pb") * F.col("a") - F.col("pa") * F.col("b")).cast("double")))
    drops = (F.col("a") > 0) & (F.col("b") > 0) & (F.col("drop") > 0)
    # a * b * (difference of the rates) squared, without its constant factor
    weight = F.try_divide(F.col("drop") * F.col("drop"), F.col("a").cast("double") * F.col("b"))
    best = F.max(F.when(drops, F.struct(weight.alias("weight"), (-F.col("minute")).alias("k"),
                                        (60 * safe_ratio("pb", "b")).alias("before"), (60 * safe_ratio("pa", "a")).alias("after"))))
    return (splits.groupBy("span", "player").agg(best.alias("best"))
            .select("span", "player", (-F.col("best.k")).alias("peak_minutes"), F.col("best.before").alias("rate_before"),
                    F.col("best.after").alias("rate_after")))
