"""Forecasts beat a constant on the latest season and use nothing that they should not
know; the bootstrap interval agrees with a plain resampling."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from courtflow.operators import forecasts
from courtflow.plans import jobs
from courtflow.session import work_path
from courtflow.sources import tables


@pytest.fixture(scope="module")
def large():
    return os.path.join(data_root(), "sf0.1")


def final_scores(spark, root):
    seasons = {r.game_id: r.season for r in jobs.resolve_games(spark, root).collect()}
    return {r.game_id: (seasons.get(r.game_id), r.home_points, r.away_points) for r in jobs.game_final_score(spark, root).collect()}


def test_win_probability_beats_a_constant(spark, large):
    scores = final_scores(spark, large)
    latest = max(season for season, _, _ in scores.values() if season)
    found = jobs.win_probability(spark, large).toPandas()
    assert set(found["game_id"]) == {game for game, (season, _, _) in scores.items() if season == latest}
    assert found["home_win_probability"].between(0, 1).all()
    earlier = [home > away for season, home, away in scores.values() if season and season < latest and home != away]
    share = np.mean(earlier)
    games = found["game_id"].map(scores)
    untied = games.map(lambda g: g[1] != g[2])
    won = games[untied].map(lambda g: g[1] > g[2]).to_numpy()
    chance = found.loc[untied, "home_win_probability"].to_numpy()
    loss = -np.log(np.where(won, chance, 1 - chance)).mean()
    assert loss <= 0.8 * -np.log(np.where(won, share, 1 - share)).mean()


def changed_feed(spark, root, season):
    """The tables of ``root``; in that season, descriptions from the third period on are swapped."""
    games = jobs.resolve_games(spark, root).where(F.col("season") == season).select("game_id", F.lit(True).alias("hit"))
    feed = tables.read_play_by_play(spark, root)
    late = F.col("hit").isNotNull() & (F.col("period") > 2)
    changed = (feed.join(games, "game_id", "left")
               .withColumns({"home_text": F.when(late, F.col("away_text")).otherwise(F.col("home_text")),
                             "away_text": F.when(late, F.col("home_text")).otherwise(F.col("away_text"))}).select(*feed.columns))
    folder = work_path(spark, "changed-feed")
    changed.write.parquet(f"{folder}/play_by_play.parquet")
    tables.read_game_logs(spark, root).write.parquet(f"{folder}/game_logs.parquet")
    return folder


def test_later_texts_change_no_earlier_probability(spark, sf001):
    latest = jobs.played_seasons(spark, sf001)[-1]
    before = {(r.game_id, r.event_no): r.home_win_probability for r in jobs.win_probability(spark, sf001).collect()}
    after = {(r.game_id, r.event_no): r.home_win_probability
             for r in jobs.win_probability(spark, changed_feed(spark, sf001, latest)).collect()}
    clock = {(r.game_id, r.event_no): r.period for r in jobs.game_clock(spark, sf001).collect()}
    early = [key for key in before if clock[key] <= 2]
    assert before.keys() == after.keys() and early
    assert all(before[key] == pytest.approx(after[key]) for key in early)
    assert any(before[key] != pytest.approx(after[key]) for key in before)


def test_points_forecast_beats_a_constant(spark, large):
    found = jobs.points_forecast(spark, large).toPandas()
    scores = final_scores(spark, large)
    latest = max(season for season, _, _ in scores.values() if season)
    seasons = {game: season for game, (season, _, _) in scores.items()}
    totals = jobs.player_game_totals(spark, large).select("player", "game_id", "points").toPandas()
    minutes = jobs.player_minutes_played(spark, large).select("player", "game_id").distinct().toPandas()
    games = minutes.merge(totals, "left").fillna({"points": 0})
    season = games["game_id"].map(seasons)
    constant = games.loc[season < latest, "points"].mean()
    assert len(found) == (season == latest).sum() > 100
    assert found["predicted_points"].notna().all() and found["points"].sum() == games.loc[season == latest, "points"].sum()
    assert ((found["predicted_points"] - found["points"]) ** 2).mean() ** 0.5 <= 0.8 * ((constant - found["points"]) ** 2).mean() ** 0.5


def test_one_season_teaches_nothing(spark, sf001):
    feed = work_path(spark, "one-season")
    tables.read_play_by_play(spark, sf001).write.parquet(f"{feed}/play_by_play.parquet")
    tables.read_game_logs(spark, sf001).withColumn("season", F.lit(2020)).write.parquet(f"{feed}/game_logs.parquet")
    assert jobs.win_probability(spark, feed).count() == jobs.points_forecast(spark, feed).count() == 0


def test_common_rate_is_shared_by_alike_players(spark):
    """Made up: players who score at one rate share it fully, quite different ones hardly."""
    rng = np.random.default_rng(4)
    rows = [(f"p{p}", int(secs), float(rng.poisson(secs * rate))) for rates in ([0.01] * 30, [0.001, 0.03] * 15)
            for p, rate in enumerate(rates) for secs in rng.integers(300, 2000, 40)]
    alike = spark.createDataFrame(rows[:1200], "player string, stint_secs long, points double")
    different = spark.createDataFrame(rows[1200:], "player string, stint_secs long, points double")
    assert forecasts.scoring_rates(alike)[2] > 20 * forecasts.scoring_rates(different)[2]


def test_stint_fatigue_interval(spark, sf001):
    rows = jobs.pipeline(spark, sf001).player_plays.select(
        "game_id", "player", "player1", "event_type", "stint", "game_secs", "time_at_start", "time_at_end").toPandas()
    rows = rows[rows["time_at_end"] - rows["time_at_start"] > 120]
    shot = (rows["player"] == rows["player1"]) & rows["event_type"].isin([1, 2])
    made, early = rows["event_type"] == 1, rows["game_secs"] <= rows["time_at_start"] + 60
    late = rows["game_secs"] >= rows["time_at_end"] - 60
    counts = pd.DataFrame({"fa": shot & early, "fm": shot & early & made, "la": shot & late, "lm": shot & late & made}).astype(int)
    stints = counts.groupby([rows["player"], rows["game_id"], rows["stint"]]).sum()
    found = {r.player: r for r in jobs.stint_fatigue_delta(spark, sf001).collect()}
    assert found.keys() == set(stints.index.get_level_values(0))
    rng, checked = np.random.default_rng(9), 0
    for player, own in stints.groupby(level=0):
        row, (fa, fm, la, lm) = found[player], own.sum()
        assert (row.stints, row.first_attempts, row.first_made, row.last_attempts, row.last_made) == (len(own), fa, fm, la, lm)
        if not fa or not la:
            assert row.delta is row.lower is row.upper is None
            continue
        assert row.delta == pytest.approx(lm / la - fm / fa)
        if checked < 40:
            checked += 1
            drawn = own.to_numpy()[rng.integers(len(own), size=(20_000, len(own)))].sum(axis=1)
            drawn = drawn[(drawn[:, 0] > 0) & (drawn[:, 2] > 0)]
            deltas = drawn[:, 3] / drawn[:, 2] - drawn[:, 1] / drawn[:, 0]
            low, high = np.quantile(deltas, [[0.01, 0.04], [0.96, 0.99]])
            assert low[0] - 1e-9 <= row.lower <= low[1] + 1e-9 and high[0] - 1e-9 <= row.upper <= high[1] + 1e-9
    assert checked == 40
