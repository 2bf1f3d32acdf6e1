"""The fatigue model against a general minimiser over all coefficients at once."""

from __future__ import annotations

import numpy as np
import pytest

from courtflow.functions import logistic
from courtflow.operators import shooting
from courtflow.plans import jobs

TERMS = shooting.FATIGUE_TERMS


def direct(rows):
    """Plain Newton steps with one column per shooter."""
    names = sorted(set(rows["player"]))
    x = np.column_stack([rows[list(TERMS)].to_numpy(float), rows["player"].to_numpy()[:, None] == np.array(names)]).astype(float)
    y, beta = rows["outcome"].to_numpy(float), np.zeros(len(TERMS) + len(names))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(beta))
        beta -= np.linalg.solve(curve, x.T @ (p - y) + beta)
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    return dict(zip([(term, None) for term in TERMS] + [("player", name) for name in names], zip(beta, errors)))


def shot_table(player_plays):
    """Shots described row by row, without grouping by stint."""
    import re
    rows = player_plays.select("game_id", "player", "player1", "side", "stint", "event_type", "time_since_start", "time_stint_mins",
                               "home_text", "away_text").toPandas()
    sides = rows.groupby(["game_id", "player"])["side"].transform("nunique")
    rows = rows[sides == 1]
    stints = rows.groupby(["game_id", "player", "stint"])["time_stint_mins"].max()
    shots = rows[(rows["player"] == rows["player1"]) & rows["event_type"].isin([1, 2])].copy()
    before = [sum(stints.get((g, p, k), 0) for k in range(1, s)) for g, p, s in zip(shots["game_id"], shots["player"], shots["stint"])]
    texts = [next((t for t in pair if t and re.search(r"\d+' ", t)), "") for pair in zip(shots["home_text"], shots["away_text"])]
    return shots.assign(outcome=shots["event_type"] == 1, base=1, stint_minutes=shots["time_since_start"] / 60,
                        game_minutes=shots["time_since_start"] / 60 + before,
                        distance=[int(re.search(r"(\d+)' ", t)[1]) if t else 0 for t in texts], three=["3PT" in t for t in texts])


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_model_of_the_feed(spark, request, folder):
    root = request.getfixturevalue(folder)
    shots = shot_table(jobs.pipeline(spark, root).player_plays)
    expected, counts = direct(shots), shots["player"].value_counts()
    found = {(row.term, row.player): row for row in jobs.fatigue_model(spark, root).collect()}
    assert found.keys() == expected.keys()
    for (term, player), (coefficient, error) in expected.items():
        row = found[term, player]
        assert row.coefficient == pytest.approx(coefficient, abs=1e-8)
        assert row.shots == (len(shots) if player is None else counts[player])
        assert row.std_error is None if player else row.std_error == pytest.approx(error, rel=1e-6)


def test_tired_players_are_found(spark):
    """Made up: each minute on court lowers the log-odds by 0.1; far shots come late."""
    rng = np.random.default_rng(3)
    minutes = rng.uniform(0, 12, 40_000)
    distance = 10 + minutes + rng.normal(0, 3, len(minutes))
    skill = rng.normal(0, 0.5, 40)
    player = rng.integers(40, size=len(minutes))
    made = rng.random(len(minutes)) < 1 / (1 + np.exp(-(1 - 0.1 * minutes - 0.05 * distance + skill[player])))
    rows = [(f"p{p}", float(y), 1.0, float(m), float(d)) for p, y, m, d in zip(player, made, minutes, distance)]
    frame = spark.createDataFrame(rows, "player string, outcome double, base double, minutes double, distance double").cache()
    terms, players = logistic.fit(frame, "player", ["base", "minutes", "distance"])
    for value, row in zip((-0.1, -0.05), list(terms.itertuples())[1:]):
        assert abs(row.coefficient - value) < 4 * row.std_error < 0.05
    assert np.corrcoef(players["coefficient"], [skill[int(name[1:])] for name in players["player"]])[0, 1] > 0.95


def test_no_shots_no_rows(spark, sf0001):
    plays = jobs.pipeline(spark, sf0001).player_plays
    assert shooting.fatigue_model(plays.where("event_type = 4")).count() == 0
