"""Physical plans: one shuffle of the events, no Cartesian products, Python
only where intended, and scans that read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from courtflow import session
from courtflow.plans import jobs
from courtflow.sources.store import cut_lineage

PLANNED = ["attach_lineups", "player_stints", "minute_box_score", "on_court_minute_box_score",
           "stint_minute_profile", "game_minute_profile", "lineup_stint_scoring",
           "combination_scoring", "adjusted_score", "minute_bucket_coverage", "smooth_trend",
           "value_density", "correction_log", "duplicate_delivery_audit", "validate_game_logs",
           "five_man_unit_scoring", "on_off_margin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    """Shuffle exchanges of a plan (broadcasts of small sides are allowed)."""
    return re.findall(r"(?<!Broadcast)Exchange (?:hash|range|round|Single)\S*", plan)


def test_no_shuffle_of_events_after_the_checkpoint(spark, odd_dir):
    p = jobs.pipeline(spark, odd_dir)
    for frame in (p.lineups, p.plays, p.player_plays.select("game_id", "player", "stint", "minute_cat")):
        plan = plan_of(frame)
        assert not shuffles(plan), plan


def test_box_score_aggregates_without_a_shuffle(spark, odd_dir):
    plan = plan_of(jobs.minute_box_score(spark, odd_dir))
    assert not shuffles(plan), plan


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_or_row_python(spark, odd_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_band_is_the_only_grouped_pandas_step(spark, odd_dir):
    assert "FlatMapGroupsInPandas" in plan_of(jobs.smooth_band(spark, odd_dir))
    assert "FlatMapGroupsInPandas" not in plan_of(jobs.smooth_trend(spark, odd_dir))


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = plan_of(jobs.late_arrival_report(spark, odd_dir))
    assert "ReadSchema: struct<game_id:bigint,event_ts:timestamp_ntz,received_at:timestamp_ntz>" in plan
    plan = plan_of(jobs.resolve_games(spark, odd_dir))
    assert "team_name" not in plan and "fetched_at" not in plan


def test_season_filter_reaches_the_scan(spark, odd_dir):
    plan = plan_of(jobs.games_for_teams(spark, odd_dir, teams=["QRV"], seasons=[2020]))
    assert "PushedFilters" in plan


@pytest.mark.parametrize("name", ["shot_points", "game_clock", "classify_plays", "period_starters", "index_plays"])
def test_event_jobs_write_nothing_and_scan_only_their_columns(spark, odd_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    assert "ExistingRDD" not in plan, plan
    assert "event_ts" not in plan and "received_at" not in plan


def test_partitions_of_a_large_feed_fit_a_task(spark, monkeypatch):
    """Player rows need up to 500 times the memory of the scanned bytes; 2.5 GB is too much for a task."""
    feed = 6 * 1024 ** 3
    monkeypatch.setattr(session, "input_bytes", lambda df: feed)
    assert 500 * feed / session.partitions_for(spark.range(1)) < 2.5 * 1024 ** 3


@pytest.mark.parametrize("name", ["rest_effect", "points_forecast"])
def test_player_rows_are_built_once(spark, odd_dir, monkeypatch, name):
    plans = []
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: plans.append(plan_of(df)) or cut_lineage(df))
    plans.append(plan_of(getattr(jobs, name)(spark, odd_dir)))
    assert sum(plan.count("Generate inline(concat(transform(lineup_home") for plan in plans) == 1
