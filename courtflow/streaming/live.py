"""Live tables kept up to date from the raw feed read as a stream.

The feed arrives as files in a landing folder; ``read_feed`` turns it into a
streaming DataFrame.  Each job runs a Structured Streaming query with its
own checkpoint, so a restarted query resumes after the last finished
micro-batch, and writes through ``foreachBatch`` into
:mod:`courtflow.sources.snapshots` tables whose commits record the batch id:
a micro-batch replayed after a failure is recognised and changes nothing.

* :func:`clean_events_stream` upserts each micro-batch into the keyed event
  store (earliest delivery per game and raw event number wins, however late
  it lands) and returns the store as cleaned events.
* :func:`on_court_stream` does the same and then rebuilds lineups with the
  batch pipeline for the games the micro-batch touched only, appending each
  touched game's current five per side.
* :func:`score_stream` keeps per-game state (each raw event's earliest
  delivery and its points) with ``applyInPandasWithState`` and emits the
  game's score whenever it changes.

Nothing is dropped for lateness: re-sends and late originals are resolved
by ``ingest_seq``, not by arrival time, so no watermark applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from courtflow.functions.pandas_steps import update_score
from courtflow.operators import events as ev
from courtflow.plans import storage
from courtflow.plans.pipeline import Pipeline
from courtflow.sources import schemas, snapshots
from courtflow.sources.snapshots import Part

BATCH = "batch_id"


def read_feed(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The raw feed as a stream of the Parquet files landing in ``landing``,
    oldest file first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schemas.PLAY_BY_PLAY)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str, name: str,
         output_mode: str = "append") -> None:
    query = (stream.writeStream.queryName(name)
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- cleaned events ---------------------------------------------------------------

def clean_events_stream(feed: DataFrame, game_logs: DataFrame, store: str,
                        checkpoint: str) -> DataFrame:
    """Keep the event store current from ``feed``; return it as cleaned events."""
    spark = game_logs.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        storage.merge_batch(spark, store, batch, batch_id)

    _run(feed, upsert, checkpoint, "live_clean_events")
    return storage.cleaned_store(spark, store, game_logs)


# -- lineups on court ----------------------------------------------------------------

ON_COURT = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("lineup_home", T.ArrayType(T.StringType())),
    T.StructField("lineup_away", T.ArrayType(T.StringType())),
    T.StructField(BATCH, T.LongType()),
])


def current_lineups(events: DataFrame, games: DataFrame) -> DataFrame:
    """Per game, the period and both lineups at its largest ``event_no``."""
    p = Pipeline(events, games)
    return (p.lineups.groupBy("game_id")
            .agg(F.max_by(F.struct("period", "lineup_home", "lineup_away"), "event_no").alias("s"))
            .select("game_id", "s.period", "s.lineup_home", "s.lineup_away"))


def _latest_per_game(df: DataFrame, columns: list[str]) -> DataFrame:
    last = F.max_by(F.struct(*columns), BATCH)
    return df.groupBy("game_id").agg(last.alias("s")).select("game_id", *[f"s.{c}" for c in columns])


def on_court_stream(feed: DataFrame, game_logs: DataFrame, store: str, out: str,
                    checkpoint: str) -> DataFrame:
    """Keep each game's current five per side from ``feed``.

    A micro-batch is merged into the event store, then only the games it
    touched are rebuilt from the store (so late rows re-run their game's
    lineups), reading only those games' hash buckets, and appended under
    the batch id.  The result is each game's
    row from its latest batch.
    """
    spark = game_logs.sparkSession
    games = ev.resolve_games(game_logs)

    def update(batch: DataFrame, batch_id: int) -> None:
        storage.merge_batch(spark, store, batch, batch_id)
        snap = snapshots.latest(spark, out)
        if batch_id <= snap.marks.get("applied_batch", -1):
            return
        touched = batch.select("game_id").distinct()
        events = (storage.read_event_store(spark, store, storage.touched_buckets(batch))
                  .join(touched, "game_id", "left_semi"))
        rows = current_lineups(events, games).withColumn(BATCH, F.lit(batch_id).cast("long"))
        folder = snapshots.write_part(rows, out, f"batch-{batch_id}", BATCH)
        snapshots.commit(spark, out, snap.replacing([Part(folder, [batch_id])],
                                                    {"applied_batch": batch_id}))

    _run(feed, update, checkpoint, "live_on_court")
    stored = snapshots.read(spark, out, ON_COURT, BATCH)
    return _latest_per_game(stored, ["period", "lineup_home", "lineup_away"])


# -- live score -------------------------------------------------------------------------

SCORE = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("home_points", T.LongType()),
    T.StructField("away_points", T.LongType()),
])

SCORE_STATE = T.StructType([
    T.StructField("raw_event_no", T.ArrayType(T.IntegerType())),
    T.StructField("ingest_seq", T.ArrayType(T.LongType())),
    T.StructField("shot_home", T.ArrayType(T.IntegerType())),
    T.StructField("shot_away", T.ArrayType(T.IntegerType())),
])

STORED_SCORE = T.StructType(list(SCORE.fields) + [T.StructField(BATCH, T.LongType())])


def score_stream(feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Live score per game; the result is each game's latest emitted score.

    Points are read from each side's text JVM-side before the state update,
    so only four small columns per row cross into Python.
    """
    spark = feed.sparkSession
    points = (ev.with_shot_points(feed)
              .select("game_id", "raw_event_no", "ingest_seq", "shot_home", "shot_away"))
    scores = points.groupBy("game_id").applyInPandasWithState(
        update_score, SCORE, SCORE_STATE, "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        snap = snapshots.latest(spark, out)
        if batch_id <= snap.marks.get("applied_batch", -1):
            return
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        folder = snapshots.write_part(rows, out, f"batch-{batch_id}", BATCH)
        snapshots.commit(spark, out, snap.replacing([Part(folder, [batch_id])],
                                                    {"applied_batch": batch_id}))

    _run(scores, store, checkpoint, "live_score", output_mode="update")
    stored = snapshots.read(spark, out, STORED_SCORE, BATCH)
    return _latest_per_game(stored, ["events", "home_points", "away_points"])
