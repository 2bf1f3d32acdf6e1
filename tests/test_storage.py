"""Stored tables: stops and restarts end in the same rows as a one-shot build."""

from __future__ import annotations

import os
import uuid

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from courtflow import session
from courtflow.operators import analysis
from courtflow.plans import jobs, storage
from courtflow.sources import snapshots, tables


def fresh_table(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tables-test/{name}-{uuid.uuid4().hex[:8]}"


class Stopped(Exception):
    """Raised by a test to end a job early."""


def stop_after(monkeypatch, name, calls):
    """Make ``storage.<name>`` fail from the call after ``calls`` on."""
    original, made = getattr(storage, name), []

    def limited(*args, **kwargs):
        if len(made) == calls:
            raise Stopped
        made.append(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(storage, name, limited)


def test_backfill_resumes_after_stop(spark, sf0001, monkeypatch):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    full = spark_rows(jobs.materialize_player_plays(spark, sf0001))
    table = fresh_table(spark, "backfill")
    with monkeypatch.context() as patch:
        stop_after(patch, "stored_player_plays", 1)
        with pytest.raises(Stopped):
            storage.season_backfill(pbp, logs, table)
    seasons = {p[0] for p in snapshots.latest(spark, table).marks["finished_seasons"]}
    assert len(seasons) == 1
    partial = storage.read_player_plays(spark, table)
    assert {r["season"] for r in partial.select("season").distinct().collect()} == seasons
    resumed = storage.season_backfill(pbp, logs, table)
    assert spark_rows(resumed) == full
    again = snapshots.latest(spark, table).version
    storage.season_backfill(pbp, logs, table)
    assert snapshots.latest(spark, table).version == again


def test_backfill_builds_what_is_delivered_later(spark, sf0001):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    middle = pbp.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    table = fresh_table(spark, "grown-backfill")
    storage.season_backfill(pbp.where(F.col("ingest_seq") <= middle), logs, table)
    grown = storage.season_backfill(pbp, logs, table)
    assert spark_rows(grown) == spark_rows(jobs.materialize_player_plays(spark, sf0001))


def test_append_adds_only_new_games(spark, sf0001):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    full = spark_rows(jobs.materialize_player_plays(spark, sf0001))
    table = fresh_table(spark, "append")
    first_game = pbp.agg({"game_id": "min"}).collect()[0][0]
    storage.append_new_games(pbp.where(f"game_id = {first_game}"), logs, table)
    stored = storage.read_player_plays(spark, table)
    assert {r["game_id"] for r in stored.select("game_id").distinct().collect()} == {first_game}
    assert spark_rows(storage.append_new_games(pbp, logs, table)) == full
    version = snapshots.latest(spark, table).version
    assert spark_rows(storage.append_new_games(pbp, logs, table)) == full
    assert snapshots.latest(spark, table).version == version


def test_event_store_restart_and_repeat(spark, sf0001, monkeypatch):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    clean = spark_rows(jobs.clean_events(spark, sf0001))
    table = fresh_table(spark, "store")
    with monkeypatch.context() as patch:
        stop_after(patch, "_absorb", 2)
        with pytest.raises(Stopped):
            storage.event_store_merge(pbp, logs, table, batches=5)
    before = spark_rows(storage.read_event_store(spark, table))
    # Applying rows again (a retried micro-batch) changes nothing.
    reached = snapshots.latest(spark, table).marks["absorbed_to"]
    storage.merge_batch(spark, table, storage.batch_rows(pbp, None, reached), 1)
    assert spark_rows(storage.read_event_store(spark, table)) == before
    version = snapshots.latest(spark, table).version
    storage.merge_batch(spark, table, storage.batch_rows(pbp, None, reached), 1)
    assert snapshots.latest(spark, table).version == version
    result = storage.event_store_merge(pbp, logs, table, batches=5)
    assert spark_rows(result) == clean


@pytest.mark.parametrize("column", ["received_at", "ingest_seq", "game_id"])
def test_event_store_absorbs_a_grown_feed(spark, sf0001, column):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    middle = pbp.agg(F.percentile_approx(column, 0.5)).first()[0]
    table = fresh_table(spark, f"grown-{column}")
    storage.event_store_merge(pbp.where(F.col(column) <= F.lit(middle)), logs, table)
    grown = storage.event_store_merge(pbp, logs, table)
    assert spark_rows(grown) == spark_rows(jobs.clean_events(spark, sf0001))
    version = snapshots.latest(spark, table).version
    storage.event_store_merge(pbp, logs, table)
    assert snapshots.latest(spark, table).version == version


def test_stop_during_a_commit_leaves_the_table_readable(spark, sf0001, monkeypatch):
    table = fresh_table(spark, "half-commit")
    snapshots.commit(spark, table, snapshots.Snapshot(1, [], {"step": "first"}))

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "_rename_new", stop)
        with pytest.raises(Stopped):
            snapshots.commit(spark, table, snapshots.Snapshot(2, [], {"step": "second"}))
    assert snapshots.latest(spark, table).marks == {"step": "first"}
    snapshots.commit(spark, table, snapshots.Snapshot(2, [], {"step": "again"}))
    assert snapshots.latest(spark, table).marks == {"step": "again"}
    with pytest.raises(Exception, match="(?i)exist"):
        snapshots.commit(spark, table, snapshots.Snapshot(2, [], {"step": "late"}))


def test_event_store_is_independent_of_batching(spark, sf0001):
    pbp = tables.read_play_by_play(spark, sf0001)
    logs = tables.read_game_logs(spark, sf0001)
    one = storage.event_store_merge(pbp, logs, fresh_table(spark, "one"), batches=1)
    seven = storage.event_store_merge(pbp, logs, fresh_table(spark, "seven"), batches=7)
    assert spark_rows(one) == spark_rows(seven)


def test_materialize_reruns_overwrite(spark, sf0001):
    first = spark_rows(jobs.materialize_player_plays(spark, sf0001))
    second = spark_rows(jobs.materialize_player_plays(spark, sf0001))
    assert first == second
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))


def test_report_of_a_growing_feed(spark, odd_dir):
    """The table gains whole games between runs; the report ends as that of one run."""
    table, feed = fresh_table(spark, "reported"), tables.read_play_by_play(spark, odd_dir)
    logs = tables.read_game_logs(spark, odd_dir)
    for share in (F.col("game_id") % 3 == 0, F.col("game_id") % 3 <= 1, F.lit(True), F.lit(True)):
        report = analysis.fatigue_report(storage.append_new_games(feed.where(share), logs, table))
    once = analysis.fatigue_report(storage.append_new_games(feed, logs, fresh_table(spark, "reported-once")))
    assert_same_rows(spark_rows(report), spark_rows(once))
    assert report.count() > 50


def test_backfill_moves_games_whose_logs_come_late(spark, sf0001):
    """Without logs the games are stored under no season, with them under their own, once."""
    feed, logs = tables.read_play_by_play(spark, sf0001), tables.read_game_logs(spark, sf0001)
    table = fresh_table(spark, "late-logs")
    storage.season_backfill(feed, logs.where("season < 2018"), table)
    late = storage.season_backfill(feed, logs, table)
    assert_same_rows(spark_rows(late), spark_rows(storage.season_backfill(feed, logs, fresh_table(spark, "all-logs"))))


def test_event_store_has_one_file_per_bucket(spark, sf0001):
    pbp = tables.read_play_by_play(spark, sf0001)
    table = f"{jobs.work_root(spark)}/one-file-{uuid.uuid4().hex}"
    storage.merge_batch(spark, table, pbp.repartition(8), 0, buckets=4)
    stored = storage.read_event_store(spark, table)
    assert len(stored.inputFiles()) == len(storage.touched_buckets(pbp, 4))
    assert stored.count() == pbp.select("game_id", "raw_event_no").distinct().count()


def test_large_event_store_is_cleaned_in_many_partitions(spark, sf0001, monkeypatch):
    table = f"{jobs.work_root(spark)}/large-{uuid.uuid4().hex}"
    storage.merge_batch(spark, table, tables.read_play_by_play(spark, sf0001), 0, buckets=4)
    monkeypatch.setattr(session, "input_bytes", lambda df: 97 * session.INPUT_BYTES_PER_PARTITION)
    cleaned = storage.cleaned_store(spark, table, tables.read_game_logs(spark, sf0001))
    assert ", 97)" in cleaned._jdf.queryExecution().executedPlan().toString()
