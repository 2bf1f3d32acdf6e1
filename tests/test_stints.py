"""Stints of the players on court, on plays made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtflow.operators import analysis as an
from courtflow.operators import stints as st

# (game_id, event_no, play_no, game_secs, lineup_home, lineup_away); event 3 of game 1 was reported late.
PLAYS = [(1, 1, 1, 10, ["a", "b"], ["x"]), (1, 2, 2, 40, ["a", "c"], ["x"]), (1, 3, 3, 30, ["a", "b"], ["x"]),
         (1, 5, 4, 90, ["b"], ["x", "b"]), (2, 1, 1, 5, ["a"], []), (2, 2, 2, None, [], []), (2, 3, 3, 70, ["a"], [])]
# (game_id, play_no, side, player, player_subbed, stint, time_at_start, time_at_end)
ROWS = [(1, 1, "Away", "x", False, 1, 10, 90), (1, 1, "Home", "a", False, 1, 10, 40), (1, 1, "Home", "b", False, 1, 10, 10),
        (1, 2, "Away", "x", False, 1, 10, 90), (1, 2, "Home", "a", False, 1, 10, 40), (1, 2, "Home", "c", False, 1, 40, 40),
        (1, 3, "Away", "x", False, 1, 10, 90), (1, 3, "Home", "a", False, 1, 10, 40), (1, 3, "Home", "b", True, 2, 30, 90),
        (1, 4, "Away", "b", True, 3, 90, 90), (1, 4, "Away", "x", False, 1, 10, 90), (1, 4, "Home", "b", False, 2, 30, 90),
        (2, 1, "Home", "a", False, 1, 5, 5), (2, 3, "Home", "a", True, 2, 70, 70)]


def _player_plays(spark):
    plays = spark.createDataFrame(PLAYS, "game_id long, event_no long, play_no long, game_secs long, "
                                         "lineup_home array<string>, lineup_away array<string>")
    return st.with_player_stints(st.explode_players(plays.repartition(3)))


def _rows(df):
    return sorted(tuple(r) for r in df.select("game_id", "play_no", "side", "player", "player_subbed", "stint",
                                              "time_at_start", "time_at_end").collect())


def test_stints_and_their_times(spark):
    assert _rows(_player_plays(spark)) == ROWS


def test_a_filter_on_plays_leaves_stints_as_they_are(spark):
    assert _rows(_player_plays(spark).where("play_no >= 3")) == [r for r in ROWS if r[1] >= 3]


def test_stints_and_actions_give_the_same_time_and_output(spark):
    made = {f"is_{shot}_made": F.lit(1) for shot in an.SHOTS}
    rows = st.with_minute_buckets(_player_plays(spark)).withColumns(
        {"player1": F.when(F.col("play_no") != 3, "b"), "is_rebound": F.lit(1), **made})
    kept = st.stints_and_actions(rows)
    assert kept.count() < rows.count()
    for result in (an.minute_box_score, lambda df: st.player_minutes_played(df).drop("plays")):
        expected = sorted(map(str, result(rows).collect()))
        assert expected and sorted(map(str, result(kept).collect())) == expected
