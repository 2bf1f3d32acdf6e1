"""One short period worked out by hand, checked stage by stage.

The game is made up for the test: players H1..H7 play for the home team
HOM and A1..A6 for the away team AWY.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtflow.operators import analysis
from courtflow.plans.pipeline import Pipeline
from courtflow.sources import schemas

GAME = 7
T0 = dt.datetime(2020, 1, 1, 20, 0, 0)

# ingest_seq, raw_event_no, clock, type, action, player1, player2, player3, home_text, away_text
ROWS = [
    (1, 2, "12:00", 12, 0, None, None, None, None, None),
    (2, 4, "12:00", 10, 0, "H1", "A1", "H2", "Jump Ball", None),
    (3, 7, "11:40", 1, 1, "H1", "H3", None, "H1 3PT Shot", None),
    (4, 7, "11:40", 1, 5, "H1", None, None, "H1 Layup", None),
    (5, 9, "11:00", 2, 1, "A2", None, "H4", "H4 BLOCK", "MISS A2 3PT Shot"),
    (6, 8, "10:59", 4, 0, "A3", None, None, None, "A3 REBOUND (Off:1 Def:0)"),
    (7, 11, "10:30", 6, 2, "H5", "A4", None, "H5 FOUL", None),
    (8, 12, "10:30", 3, 11, "A4", None, None, None, "A4 Free Throw 1 of 2"),
    (9, 13, "10:30", 8, 0, "H1", "H6", None, "SUB", None),
    (10, 14, "10:30", 8, 0, "A5", "A6", None, None, "SUB"),
    (11, 15, "10:30", 3, 12, "A4", None, None, None, "A4 Free Throw 2 of 2"),
    (12, 16, "9:50", 6, 11, "H7", None, None, "H7 Technical", None),
    (13, 17, "9:50", 8, 0, "H2", "H1", None, "SUB", None),
    (14, 18, "8:45", 1, 5, "H1", None, None, "H1 Layup", None),
    (15, 19, "0:00", 13, 0, None, None, None, None, None),
]


def team_of(player):
    if player is None:
        return None
    return "HOM" if player.startswith("H") else "AWY"


def raw_rows():
    out = []
    for seq, raw, clock, et, at, p1, p2, p3, home, away in ROWS:
        minutes, seconds = (int(v) for v in clock.split(":"))
        out.append((GAME, seq, raw, et, at, 1, clock, minutes, seconds, p1, p2, p3,
                    team_of(p1), team_of(p2), team_of(p3), home, away, T0, T0))
    return out


@pytest.fixture(scope="module")
def game(spark):
    pbp = spark.createDataFrame(raw_rows(), schemas.PLAY_BY_PLAY)
    logs = spark.createDataFrame(
        [(2020, 1, GAME, dt.date(2020, 1, 1), "HOM", "AWY", "H", "Regular Season", "Home", T0),
         (2020, 2, GAME, dt.date(2020, 1, 1), "AWY", "HOM", "A", "Regular Season", "Away", T0)],
        schemas.GAME_LOGS)
    return Pipeline.from_tables(pbp, logs)


def by_event(df, *cols):
    return {r["event_no"]: (r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols))
            for r in df.select("event_no", *cols).collect()}


def test_dedup_and_numbering(game):
    clean = game.clean.orderBy("event_no").collect()
    assert [r["ingest_seq"] for r in clean] == [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15]
    assert [r["event_no"] for r in clean] == list(range(1, 15))
    assert clean[11]["clock"] == "09:50"
    assert {r["home_team"] for r in clean} == {"HOM"}


def test_clock_and_score(game):
    secs = by_event(game.events, "game_secs")
    assert [secs[e] for e in range(1, 15)] == [0, 0, 20, 60, 61, 90, 90, 90, 90, 90, 130, 130, 195, 720]
    score = by_event(game.events, "pts_home", "pts_away")
    assert score[3] == (3, 0) and score[7] == (3, 1) and score[10] == (3, 2) and score[13] == (5, 2)
    assert by_event(game.events, "margin_before_home")[13] == 1


def test_starters(game):
    starters = {(r["side"], r["player"]) for r in game.starters.collect()}
    assert starters == {("Home", f"H{i}") for i in range(1, 6)} | {("Away", f"A{i}") for i in range(1, 6)}


def test_lineups(game):
    lineups = by_event(game.lineups, "lineup_home", "lineup_away")
    start_home = ["H1", "H2", "H3", "H4", "H5"]
    start_away = ["A1", "A2", "A3", "A4", "A5"]
    for e in range(1, 8):
        assert lineups[e] == (start_home, start_away)
    for e in (8, 9, 10, 11):
        assert lineups[e][0] == ["H2", "H3", "H4", "H5", "H6"]
    for e in (12, 13, 14):
        assert lineups[e][0] == ["H1", "H3", "H4", "H5", "H6"]
    assert lineups[8][1] == start_away
    for e in range(9, 15):
        assert lineups[e][1] == ["A1", "A2", "A3", "A4", "A6"]


def test_sub_chances_order_and_adjusted_score(game):
    can_sub = by_event(game.events, "can_sub")
    assert [e for e, v in sorted(can_sub.items()) if v == 1] == [6, 11]
    order = by_event(game.events, "play_order")
    assert [e for e, _ in sorted(order.items(), key=lambda kv: kv[1])] == \
        [1, 2, 3, 4, 5, 6, 7, 10, 8, 9, 11, 12, 13, 14]
    adjusted = by_event(game.events, "new_pts_home", "new_pts_away")
    for e in range(6, 11):
        assert adjusted[e] == (3, 2)


def test_plays_and_lineup_runs(game):
    plays = game.plays
    assert sorted(r["event_no"] for r in plays.collect()) == list(range(2, 14))
    assert game.player_plays.count() == 120
    runs = by_event(plays, "lineup_stint")
    expected = {2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 10: 1, 8: 2, 9: 3, 11: 3, 12: 4, 13: 4}
    assert runs == expected


def test_stints_and_minutes(game):
    rows = game.player_plays
    spans = {(r["player"], r["stint"]): (r["time_at_start"], r["time_at_end"])
             for r in rows.select("player", "stint", "time_at_start", "time_at_end").distinct().collect()}
    assert spans[("H1", 1)] == (0, 90) and spans[("H1", 2)] == (130, 195)
    assert spans[("H2", 1)] == (0, 130)
    assert spans[("H6", 1)] == (90, 195)
    minute = {(r["player"], r["event_no"]): r["minute_cat"] for r in rows.collect()}
    assert minute[("H3", 4)] == 1 and minute[("H3", 5)] == 2


def test_shot_flags(game):
    flags = by_event(game.events, "is_2pt_made", "is_3pt_made")
    assert flags[4] == (0, None)


def test_actor_box_score(game):
    box = analysis.minute_box_score(game.player_plays, analysis.ACTOR)
    made = {(r["player"], r["stint"], r["minute_cat"]): r for r in box.collect()}
    assert made[("H1", 1, 1)]["total_3pt_made"] == 1
    assert made[("H1", 2, 2)]["total_2pt_made"] == 1
    assert made[("A4", 1, 2)]["total_ft_made"] == 2
    assert made[("A4", 1, 2)]["total_ft_attempt"] == 2
    assert box.where(F.col("total_3pt_made") > 0).count() == 1


def test_side_without_starters(spark):
    """Made up: nobody of the home team acts before its only substitution, which names no
    leaving player, so its lineup is unknown until then."""
    rows = [(GAME, 1, 1, 1, 1, 1, "12:00", 12, 0, "A1", None, None, "AWY", None, None, None, "A1 Layup", T0, T0),
            (GAME, 2, 2, 8, 0, 1, "11:00", 11, 0, None, "H1", None, "HOM", "HOM", None, "SUB", None, T0, T0),
            (GAME, 3, 3, 1, 1, 1, "10:00", 10, 0, "A1", None, None, "AWY", None, None, None, "A1 Layup", T0, T0)]
    logs = [(2020, 1, GAME, dt.date(2020, 1, 1), "HOM", "AWY", "H", "Regular Season", "Home", T0)]
    own = Pipeline.from_tables(spark.createDataFrame(rows, schemas.PLAY_BY_PLAY), spark.createDataFrame(logs, schemas.GAME_LOGS))
    assert by_event(own.lineups, "lineup_home", "lineup_away") == {1: ([], ["A1"]), 2: (["H1"], ["A1"]), 3: (["H1"], ["A1"])}
