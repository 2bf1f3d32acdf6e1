"""Adjusted plus-minus against a direct solve; the made-up runs are small."""

from __future__ import annotations

import numpy as np
import pytest

from courtflow.operators import impact
from courtflow.plans import jobs

RUNS = "plays long, home_points long, away_points long, lineup_home array<string>, lineup_away array<string>"


def direct(runs, penalty):
    names = sorted({name for run in runs for name in [*run[3], *run[4]]})
    signs = np.array([[(name in run[3]) - (name in run[4]) for name in names] + [1] for run in runs], float)
    plays = np.array([run[0] for run in runs], float)
    margin = np.array([100 * (run[1] - run[2]) / run[0] for run in runs])
    root = np.sqrt(plays)[:, None]
    ridge = np.diag([*np.full(len(names), penalty ** 0.5), 0])
    found = np.linalg.lstsq(np.vstack([signs * root, ridge]), np.append(margin * root[:, 0], np.zeros(len(names) + 1)), rcond=None)[0]
    return {name: (int(sum(run[0] for run in runs if name in [*run[3], *run[4]])), rating, found[-1])
            for name, rating in zip(names, found)}


def check(found, expected):
    assert {row.player for row in found} == set(expected)
    for row in found:
        assert (row.plays, row.rating, row.home_advantage) == pytest.approx(expected[row.player], rel=1e-7, abs=1e-7)


@pytest.mark.parametrize("penalty", [0.5, 1000.0])
def test_ratings_equal_a_direct_solve(spark, penalty):
    rng = np.random.default_rng(1)
    names = [f"P{i}, é" for i in range(14)]
    runs = []
    for _ in range(90):
        ten = [str(name) for name in rng.choice(names, 10, replace=False)]
        runs.append((int(rng.integers(1, 30)), int(rng.integers(9)), int(rng.integers(9)), sorted(ten[:5]), sorted(ten[5:])))
    runs += [(3, 2, 0, ["P1, é"], ["P1, é", "only here"]), (4, 0, 2, [], ["P2, é"]), (5, 3, 3, [], [])]
    check(impact.adjusted_plus_minus(spark.createDataFrame(runs, RUNS), penalty).collect(), direct(runs, penalty))
    assert impact.adjusted_plus_minus(spark.createDataFrame([], RUNS)).count() == 0


def test_ratings_of_the_feed(spark, odd_dir):
    runs = [(r.plays, r.home_points, r.away_points, r.lineup_home, r.lineup_away)
            for r in jobs.lineup_stint_scoring(spark, odd_dir).collect()]
    check(jobs.adjusted_plus_minus(spark, odd_dir).collect(), direct(runs, 1000.0))
