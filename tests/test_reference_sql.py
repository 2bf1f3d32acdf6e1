"""Each job equals its reference SQL, run by DuckDB over the same tables.

The ``odd`` table set carries NULLs, repeated deliveries and repeated keys;
``sf0.01`` is the regular feed.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from courtflow.plans import jobs, reference_sql

CHECKED = [name for name in reference_sql.available() if hasattr(jobs, name)]

# Jobs whose result must equal another relation's SQL.
EQUAL_TO = {"season_backfill": "materialize_player_plays",
            "append_new_games": "materialize_player_plays",
            "event_store_merge": "clean_events"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def table_set(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(EQUAL_TO))
def test_stored_job_equals_reference_sql(spark, table_set, name):
    root, con = table_set
    actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = duck_rows(con, reference_sql.statement(EQUAL_TO[name]))
    assert_same_rows(actual, expected)


def test_team_fatigue_profile_with_low_support(spark):
    """The team's games in one season rarely reach the default support, so the
    comparison also runs with a minimum of one game."""
    root = os.path.join(data_root(), "sf0.1")
    actual = spark_rows(jobs.team_fatigue_profile(spark, root, min_games=1))
    sql = reference_sql.statement("team_fatigue_profile").replace("HAVING count(*) >= 9",
                                                                  "HAVING count(*) >= 1")
    expected = duck_rows(duck(root), sql)
    assert len(expected) > 100
    assert_same_rows(actual, expected)
