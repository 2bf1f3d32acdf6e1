"""Jobs without a single SQL statement: checked against direct computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root, duck, spark_rows
from courtflow.plans import jobs
from courtflow.plans.pipeline import PLAYER_EVENT_COLUMNS


def test_table_summary_counts_match_duckdb(spark):
    root = os.path.join(data_root(), "odd")
    con = duck(root)
    got = {(r["table_name"], r["column_name"]): r for r in jobs.table_summary(spark, root).collect()}
    for table in ("play_by_play", "game_logs", "players"):
        columns = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for position, column in enumerate(columns, start=1):
            nulls, distinct = con.execute(
                f'SELECT count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchall()[0]
            r = got[(table, column)]
            assert (r["position"], r["rows"], r["nulls"], r["distinct_values"]) == \
                (position, rows, nulls, distinct), (table, column)


def test_player_event_build_equals_full_pipeline_on_selected_games(spark):
    root = os.path.join(data_root(), "sf0.1")
    built = jobs.player_event_build(spark, root, teams=["QRV"], seasons=[2020])
    assert built.columns == PLAYER_EVENT_COLUMNS
    assert len(built.columns) == 46
    selected = jobs.games_for_teams(spark, root, teams=["QRV"], seasons=[2020]).select("game_id")
    full = jobs.pipeline(spark, root).player_plays.join(selected, "game_id", "left_semi")
    keys = ["game_id", "play_no", "side", "player", "stint", "minute_cat", "lineup_stint",
            "new_pts_home", "new_pts_away", "is_2pt_made", "is_3pt_made", "is_ft_made"]
    assert spark_rows(built.select(*keys)) == spark_rows(full.select(*keys))
    assert built.where(~F.array_contains("lineups", F.col("player"))).count() == 0
    assert built.select("game_id").distinct().count() == selected.count()
