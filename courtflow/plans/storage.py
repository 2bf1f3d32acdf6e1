"""Stored tables of the pipeline: the player-play table and the event store.

* :func:`materialize_player_plays` builds every game's player-play rows once
  and stores them partitioned by season; a rerun replaces the whole table.
* :func:`season_backfill` builds the same table one season at a time from
  the raw feed staged once by season; each season becomes visible in one
  commit that also records it as finished, so a restarted run skips
  finished seasons and builds what was delivered since.
* :func:`append_new_games` builds only games absent from the table and adds
  them; a rerun with nothing new commits nothing.
* :func:`event_store_merge` absorbs raw event batches into a store keyed by
  (game, raw event number) that keeps the earliest delivery; each batch
  rewrites only the hash buckets of game ids it touches and records how far
  the feed is absorbed in the same commit, so the next run goes on from there.

All tables are :mod:`courtflow.sources.snapshots` tables: nothing is ever
written over or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.operators import events as ev
from courtflow.plans.pipeline import Pipeline, STORED_COLUMNS, stored_player_plays
from courtflow.session import partitions_for
from courtflow.sources import schemas, snapshots
from courtflow.sources.snapshots import Part, Snapshot

SEASON = "season"
BUCKET = "bucket"
# Hash buckets of the event store; a batch rewrites only the buckets it touches.
EVENT_STORE_BUCKETS = 64

PLAYER_PLAYS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("event_no", T.LongType()),
    T.StructField("play_no", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("player", T.StringType()),
    T.StructField("player1", T.StringType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("game_secs", T.LongType()),
    T.StructField("stint", T.LongType()),
    T.StructField("minute_cat", T.IntegerType()),
    T.StructField("score_change", T.IntegerType()),
    T.StructField("is_2pt_made", T.IntegerType()),
    T.StructField("is_3pt_made", T.IntegerType()),
    T.StructField("is_ft_made", T.IntegerType()),
    T.StructField("is_rebound", T.IntegerType()),
])

EVENT_STORE = T.StructType(list(schemas.PLAY_BY_PLAY.fields)
                           + [T.StructField(BUCKET, T.IntegerType())])


def _partition_values(spark: SparkSession, folder: str, column: str) -> list:
    """Values of ``column`` written under ``folder`` (from its sub-folder names)."""
    fs, path = snapshots._fs(spark, folder)
    if not fs.exists(path):
        return []
    values = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            raw = name.split("=", 1)[1]
            values.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else int(raw))
    return sorted(values, key=lambda v: (v is None, v))


def read_player_plays(spark: SparkSession, table: str) -> DataFrame:
    """The stored player-play rows of the newest commit."""
    return snapshots.read(spark, table, PLAYER_PLAYS, SEASON)


def materialize_player_plays(pipeline: Pipeline, table: str) -> DataFrame:
    """Store every game's player-play rows by season, replacing the table."""
    spark = pipeline.play_by_play.sparkSession
    rows = stored_player_plays(pipeline).select(*STORED_COLUMNS)
    folder = snapshots.write_part(rows, table, "full", SEASON)
    previous = snapshots.latest(spark, table)
    seasons = _partition_values(spark, folder, SEASON)
    snapshots.commit(spark, table, Snapshot(previous.version + 1, [Part(folder, seasons)],
                                            previous.marks))
    return read_player_plays(spark, table)


def stage_by_season(play_by_play: DataFrame, games: DataFrame, table: str) -> str:
    """Write the raw events once, partitioned by their game's season (NULL
    for games without logs), into a fresh folder of ``table``."""
    seasons = games.select("game_id", SEASON)
    staged = play_by_play.join(seasons, "game_id", "left")
    return snapshots.write_part(staged, table, "staged-events", SEASON)


STAGED = T.StructType(list(schemas.PLAY_BY_PLAY.fields) + [T.StructField(SEASON, T.IntegerType())])


def season_positions(play_by_play: DataFrame, games: DataFrame) -> list[list]:
    """Per season the number of delivered rows and the last delivery, games without
    logs last.  Reads two columns of the feed."""
    rows = (play_by_play.select("game_id", "ingest_seq").join(games.select("game_id", SEASON), "game_id", "left")
            .groupBy(SEASON).agg(F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("last")).collect())
    return sorted(([r[SEASON], r["n"], r["last"]] for r in rows), key=lambda p: (p[0] is None, p[0]))


def season_backfill(play_by_play: DataFrame, game_logs: DataFrame, table: str) -> DataFrame:
    """Build the stored player-play table season by season, oldest first.

    A season is finished once its rows are committed together with its position
    in the feed (rows and last delivery).  A restart skips finished seasons;
    seasons that are new, or that got more deliveries since, are built, and seasons
    without games any more are dropped.  Games without logs go first: once
    their logs arrive they move to a season, and are never in the table twice.  The
    events of the seasons to build are staged once, partitioned by season, and a
    restart with the same feed reuses them.
    """
    spark = play_by_play.sparkSession
    games = ev.resolve_games(game_logs)
    snap = snapshots.latest(spark, table)
    positions = season_positions(play_by_play, games)
    done = snap.marks.get("finished_seasons", [])
    gone = snap.values() - {p[0] for p in positions}
    if gone:
        done = [p for p in done if p[0] not in gone]
        snap = snapshots.commit(spark, table, snap.without(gone, {"finished_seasons": done}))
    todo = sorted((p for p in positions if p not in done), key=lambda p: (p[0] is not None, p[0]))
    if not todo:
        return read_player_plays(spark, table)
    staged = snap.marks.get("staged_events", {})
    if staged.get("positions") != positions:
        seasons = [p[0] for p in todo]
        wanted = games.where(F.col(SEASON).isin([x for x in seasons if x is not None]))
        events = (play_by_play if None in seasons
                  else play_by_play.join(wanted.select("game_id"), "game_id", "left_semi"))
        staged = {"positions": positions, "folder": stage_by_season(events, games, table)}
        snap = snapshots.commit(spark, table, snap.replacing([], {"staged_events": staged}))
    for position in todo:
        season = position[0]
        events = (spark.read.schema(STAGED).option("basePath", staged["folder"]).parquet(staged["folder"])
                  .where(F.col(SEASON).isNull() if season is None else F.col(SEASON) == season)
                  .drop(SEASON))
        rows = stored_player_plays(Pipeline(events, games)).select(*STORED_COLUMNS)
        folder = snapshots.write_part(rows, table, f"season-{season}", SEASON)
        done = [p for p in done if p[0] != season] + [position]
        snap = snapshots.commit(spark, table, snap.replacing([Part(folder, [season])], {"finished_seasons": done}))
    return read_player_plays(spark, table)


def append_new_games(play_by_play: DataFrame, game_logs: DataFrame, table: str) -> DataFrame:
    """Build and add the games absent from the stored table; stored games stay.

    Stored game ids (one row per game, read from the ``game_id`` column
    only) anti-join the raw events before the pipeline runs, so only new
    games are built.  Nothing new means no commit.
    """
    spark = play_by_play.sparkSession
    snap = snapshots.latest(spark, table)
    stored_ids = read_player_plays(spark, table).select("game_id").distinct()
    fresh = play_by_play.join(stored_ids, "game_id", "left_anti")
    pipeline = Pipeline(fresh, ev.resolve_games(game_logs))
    rows = stored_player_plays(pipeline).select(*STORED_COLUMNS)
    folder = snapshots.write_part(rows, table, "append", SEASON)
    seasons = _partition_values(spark, folder, SEASON)
    if seasons:
        snapshots.commit(spark, table, Snapshot(snap.version + 1,
                                                snap.parts + [Part(folder, seasons)], snap.marks))
    return read_player_plays(spark, table)


# -- the keyed event store ------------------------------------------------------

def bucket_of(game_id: F.Column, buckets: int = EVENT_STORE_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(game_id), F.lit(buckets)).cast("int")


def read_event_store(spark: SparkSession, table: str, buckets: Sequence[int] | None = None) -> DataFrame:
    """The store's raw rows: one per (game, raw event number), earliest delivery.

    With ``buckets``, only those hash buckets are listed and read.
    """
    rows = snapshots.read(spark, table, EVENT_STORE, BUCKET)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(list(buckets)))
    return rows.drop(BUCKET)


def cleaned_store(spark: SparkSession, table: str, game_logs: DataFrame) -> DataFrame:
    """The store as cleaned events, in partitions that grow in number with the store."""
    rows = read_event_store(spark, table)
    return ev.clean_events(rows, ev.resolve_games(game_logs), partitions_for(rows))


def touched_buckets(batch: DataFrame, buckets: int = EVENT_STORE_BUCKETS) -> list[int]:
    """Hash buckets of the games in ``batch`` (at most ``buckets`` values)."""
    rows = batch.select(bucket_of(F.col("game_id"), buckets).alias(BUCKET)).distinct().collect()
    return sorted(r[BUCKET] for r in rows)


def earliest_delivery(rows: DataFrame) -> DataFrame:
    """Per (game, raw event number) the row with the smallest ``ingest_seq``.  The rows
    have their game's bucket, so rows dealt out by bucket are not shuffled again."""
    first = Window.partitionBy(BUCKET, "game_id", "raw_event_no").orderBy("ingest_seq")
    return rows.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")


def _absorb(spark: SparkSession, table: str, batch: DataFrame, snap: Snapshot, label: str,
            buckets: int, marks: dict) -> Snapshot:
    """Merge raw rows into the buckets they touch (at most ``buckets`` values reach
    the driver), keeping the earliest delivery per key, and commit with ``marks``."""
    keyed = batch.select(*schemas.PLAY_BY_PLAY.fieldNames()).withColumn(
        BUCKET, bucket_of(F.col("game_id"), buckets))
    touched = sorted(r[BUCKET] for r in keyed.select(BUCKET).distinct().collect())
    parts = []
    if touched:
        current = snapshots.read(spark, table, EVENT_STORE, BUCKET, snap).where(F.col(BUCKET).isin(touched))
        # One task writes a bucket, as one file: the store's files do not multiply with its tasks.
        # Twice as many partitions as buckets, so that few buckets share one.
        merged = earliest_delivery(current.unionByName(keyed).repartition(2 * len(touched), BUCKET))
        parts = [Part(snapshots.write_part(merged, table, label, BUCKET), touched)]
    return snapshots.commit(spark, table, snap.replacing(parts, marks))


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int,
                buckets: int = EVENT_STORE_BUCKETS) -> Snapshot:
    """Upsert one numbered micro-batch of raw rows into the event store.

    A batch already recorded as applied is skipped.  Re-applying one would
    change nothing either, since the earliest delivery is kept.
    """
    snap = snapshots.latest(spark, table)
    if batch_id <= snap.marks.get("applied_batch", -1):
        return snap
    return _absorb(spark, table, batch, snap, f"batch-{batch_id}", buckets, {"applied_batch": batch_id})


def received_batches(play_by_play: DataFrame, batches: int) -> list[tuple]:
    """Consecutive ``received_at`` ranges (from, to) with about as many rows each.

    Boundaries are approximate quantiles (``batches - 1`` values reach the
    driver); any split is valid since the store's result does not depend on
    the batching.
    """
    probs = [i / batches for i in range(1, batches)]
    cuts = [] if not probs else (
        play_by_play.agg(F.percentile_approx("received_at", probs).alias("q")).first()["q"] or [])
    bounds = [None] + [str(cut) for cut in sorted(set(cuts))] + [None]
    return list(zip(bounds[:-1], bounds[1:]))


def batch_rows(play_by_play: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Rows received from ``lo`` on and before ``hi``; rows without a time belong
    to the first range.  The column is compared with plain literals, which
    reach the Parquet reader."""
    received = F.col("received_at")
    rows = play_by_play
    if lo is not None:
        rows = rows.where(received >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        before = received < F.lit(hi).cast("timestamp_ntz")
        rows = rows.where(before if lo is not None else before | received.isNull())
    return rows


def event_store_merge(play_by_play: DataFrame, game_logs: DataFrame, table: str,
                      batches: int = 4, buckets: int = EVENT_STORE_BUCKETS) -> DataFrame:
    """Absorb what the store lacks of the raw feed, in ``batches`` consecutive
    ``received_at`` ranges, and return the store as cleaned events (numbered and
    with teams).

    Each commit records how far the feed is absorbed and how many rows that
    is.  A later run goes on from there, so a grown feed adds its new rows.  If
    rows have turned up below that point since, the feed is absorbed anew,
    which changes only what they change.
    """
    spark = play_by_play.sparkSession
    snap = snapshots.latest(spark, table)
    reached, absorbed = snap.marks.get("absorbed_to"), snap.marks.get("absorbed_rows", 0)
    if reached is not None and batch_rows(play_by_play, None, reached).count() != absorbed:
        reached, absorbed = None, 0
    rest = batch_rows(play_by_play, reached, None)
    size, newest = rest.agg(F.count(F.lit(1)), F.max("received_at") + F.expr("interval 1 microsecond")).first()
    for lo, hi in received_batches(rest, batches) if size else []:
        lo, hi = lo or reached, hi or (str(newest) if newest else None)
        batch = batch_rows(play_by_play, lo, hi)
        absorbed += batch.count()
        snap = _absorb(spark, table, batch, snap, "received", buckets, {"absorbed_to": hi, "absorbed_rows": absorbed})
    return cleaned_store(spark, table, game_logs)
