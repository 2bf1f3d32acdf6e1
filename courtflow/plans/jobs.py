"""Runnable jobs: each takes a session and the folder holding the input
tables (``game_logs``, ``play_by_play``, ``players`` as Parquet) and returns
its result as a DataFrame.

Defaults that stand in for a user's choice (teams, seasons, thresholds) are
keyword arguments; the pipeline jobs cover every game in the tables.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.operators import analysis as an
from courtflow.operators import events as ev
from courtflow.operators import forecasts
from courtflow.operators import impact
from courtflow.operators import lineups as lu
from courtflow.operators import names as nm
from courtflow.operators import quality
from courtflow.operators import seasons as sn
from courtflow.operators import shooting
from courtflow.operators import stats
from courtflow.operators import stints as st
from courtflow.plans import storage
from courtflow.plans.pipeline import Pipeline, player_event_table
from courtflow.session import apply_settings, work_path, work_root
from courtflow.sources import tables
from courtflow.sources.store import cut_lineage

LOG = logging.getLogger(__name__)

HOT_TEAM = "QRV"
DEFAULT_TEAMS = (HOT_TEAM,)
DEFAULT_SEASONS = (2020,)
FOCUS_TAGS = ("P1", "P2", "P3")


def pipeline(spark: SparkSession, root: str, teams: Sequence[str] | None = None,
             seasons: Sequence[int] | None = None, uniform_minutes: bool = False) -> Pipeline:
    """The pipeline over the tables in ``root`` (all games unless restricted)."""
    apply_settings(spark)
    work_root(spark)
    return Pipeline.from_tables(tables.read_play_by_play(spark, root),
                                tables.read_game_logs(spark, root),
                                teams=teams, seasons=seasons, uniform_minutes=uniform_minutes)


def write_and_read(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the work folder
    and return the table read back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# -- checks of the raw feed ---------------------------------------------------

def quarantine_play_by_play(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed by the feed rules.

    Offending rows, each with the first rule it breaks, are written to a
    quarantine table (read back and returned second); the rows breaking no
    rule are returned first, unchanged, for the pipeline to read.
    """
    apply_settings(spark)
    work_root(spark)
    passed, quarantined = quality.split_valid(tables.read_play_by_play(spark, root))
    return passed, write_and_read(quarantined, "quarantine_play_by_play")


def validate_play_by_play(spark: SparkSession, root: str) -> DataFrame:
    """Delivered raw rows that break a feed rule, with the first rule broken."""
    _, quarantined = quarantine_play_by_play(spark, root)
    return quarantined.select("game_id", "ingest_seq", "rule")


def validate_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_game_logs(tables.read_game_logs(spark, root))


def correction_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_log(tables.read_play_by_play(spark, root))


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_delivery_audit(tables.read_play_by_play(spark, root))


def late_arrival_report(spark: SparkSession, root: str, lateness_secs: int = 300) -> DataFrame:
    return quality.late_arrival_report(tables.read_play_by_play(spark, root), lateness_secs)


def table_summary(spark: SparkSession, root: str,
                  names: Sequence[str] = ("play_by_play", "game_logs", "players")) -> DataFrame:
    """Row count and, per column, type, NULLs and distinct values of each table."""
    summaries = [quality.table_summary(tables.read_table(spark, root, n), n) for n in names]
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result


# -- games and cleaned events -------------------------------------------------

def resolve_games(spark: SparkSession, root: str) -> DataFrame:
    return ev.resolve_games(tables.read_game_logs(spark, root))


def games_for_teams(spark: SparkSession, root: str, teams: Sequence[str] = DEFAULT_TEAMS,
                    seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    return ev.games_for_teams(resolve_games(spark, root), teams, seasons)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events, written as a table and read back."""
    return write_and_read(pipeline(spark, root).cleaned,
                          "clean_events")


def _events(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return pipeline(spark, root).scored_events.select(*ev.EVENT_KEY, *cols)


def shot_points(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "shot_home", "shot_away")


def running_score(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "pts_home", "pts_away")


def game_clock(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "period", "game_secs")


def score_margin(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "margin_before_home", "margin_before_away")


def flag_sub_chances(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "can_sub")


def order_free_throws(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "anchor", "play_order")


def adjusted_score(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "clock_key", "sub_window", "new_pts_home", "new_pts_away")


def classify_plays(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "text", "score_change", "is_2pt_made", "is_3pt_made",
                   "is_ft_made", "is_rebound")


def game_final_score(spark: SparkSession, root: str) -> DataFrame:
    return ev.game_final_score(pipeline(spark, root).scored_events)


# -- lineups ------------------------------------------------------------------

def first_substitutions(spark: SparkSession, root: str) -> DataFrame:
    return lu.first_substitutions(pipeline(spark, root).cleaned)


def period_starters(spark: SparkSession, root: str) -> DataFrame:
    return lu.period_starters(pipeline(spark, root).cleaned)


def period_starters_wide(spark: SparkSession, root: str) -> DataFrame:
    return lu.period_starters_wide(period_starters(spark, root))


def substitution_lineups(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).substitution_lineups


def attach_lineups(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).lineups.select(
        "game_id", "event_no", "period", "lineup_home", "lineup_away")


def lineup_size_check(spark: SparkSession, root: str) -> DataFrame:
    return lu.lineup_size_check(pipeline(spark, root).lineups)


# -- plays and stints ---------------------------------------------------------

def index_plays(spark: SparkSession, root: str) -> DataFrame:
    return st.index_plays(pipeline(spark, root).cleaned).select("game_id", "event_no", "play_no")


def global_play_index(spark: SparkSession, root: str) -> DataFrame:
    return st.global_play_index(st.index_plays(pipeline(spark, root).clean))


def lineup_stints(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).plays.select(
        "game_id", "event_no", "play_order", "lineup_change", "lineup_stint")


def lineup_stint_scoring(spark: SparkSession, root: str) -> DataFrame:
    return st.lineup_stint_scoring(pipeline(spark, root).plays)


def five_man_unit_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Points for and against per team and five-player unit over all games."""
    p = pipeline(spark, root)
    return st.five_man_unit_scoring(st.lineup_stint_scoring(p.plays), p.games)


def on_off_margin(spark: SparkSession, root: str) -> DataFrame:
    """Each player's team margin per 100 plays on court and off court, per season."""
    p = pipeline(spark, root)
    return st.on_off_margin(p.player_plays, p.plays, p.games)


def explode_players(spark: SparkSession, root: str) -> DataFrame:
    return st.explode_players(pipeline(spark, root).plays).select(
        "game_id", "event_no", "play_no", "side", "player")


STINT_COLUMNS = ["game_id", "event_no", "player", "side", "player_subbed", "stint",
                 "time_at_start", "time_at_end", "time_stint_secs", "time_stint_mins",
                 "time_since_start"]


def player_stints(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).player_plays.select(*STINT_COLUMNS)


def minute_buckets(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).player_plays.select(
        "game_id", "event_no", "side", "player", "minute_cat")


def minute_buckets_uniform(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, uniform_minutes=True).player_plays.select(
        "game_id", "event_no", "side", "player", "minute_cat")


def player_minutes_played(spark: SparkSession, root: str) -> DataFrame:
    return st.player_minutes_played(pipeline(spark, root).player_plays)


def minute_bucket_coverage(spark: SparkSession, root: str) -> DataFrame:
    return st.minute_bucket_coverage(pipeline(spark, root).player_plays)


def player_stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return st.player_stint_summary(pipeline(spark, root).player_plays)


def player_event_build(spark: SparkSession, root: str, teams: Sequence[str] = DEFAULT_TEAMS,
                       seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """The whole job for chosen teams and seasons: one row per play and
    on-court player, opponents' games included."""
    return player_event_table(pipeline(spark, root, teams=teams, seasons=seasons))


# -- box scores and profiles --------------------------------------------------

def minute_box_score(spark: SparkSession, root: str) -> DataFrame:
    return an.minute_box_score(pipeline(spark, root).player_plays, an.ACTOR)


def on_court_minute_box_score(spark: SparkSession, root: str) -> DataFrame:
    return an.minute_box_score(pipeline(spark, root).player_plays, an.ON_COURT)


def stint_minute_profile(spark: SparkSession, root: str, min_games: int = 9) -> DataFrame:
    return an.stint_minute_profile(minute_box_score(spark, root), min_games)


def game_minute_profile(spark: SparkSession, root: str, min_games: int = 10) -> DataFrame:
    return an.game_minute_profile(minute_box_score(spark, root), min_games)


def on_court_stint_profile(spark: SparkSession, root: str, min_games: int = 9) -> DataFrame:
    return an.stint_minute_profile(on_court_minute_box_score(spark, root), min_games)


def on_court_game_profile(spark: SparkSession, root: str, min_games: int = 10) -> DataFrame:
    return an.game_minute_profile(on_court_minute_box_score(spark, root), min_games)


def team_fatigue_profile(spark: SparkSession, root: str, teams: Sequence[str] = DEFAULT_TEAMS,
                         seasons: Sequence[int] = DEFAULT_SEASONS, min_games: int = 9) -> DataFrame:
    """Stint-minute profiles of every player seen on a listed team's side,
    computed over the selected games only (opponents' rows included)."""
    p = pipeline(spark, root, teams=teams, seasons=seasons)
    rows = p.player_plays
    profile = an.stint_minute_profile(an.minute_box_score(rows, an.ACTOR), min_games)
    return profile.join(an.players_of_teams(rows, teams), "player", "left_semi")


def player_game_totals(spark: SparkSession, root: str) -> DataFrame:
    return an.player_game_totals(minute_box_score(spark, root))


def default_focus(p: Pipeline, team: str = HOT_TEAM) -> list[tuple[str, str]]:
    """Default focus: the team's three most frequent actors, tagged P1..P3."""
    names = an.top_actors(st.index_plays(p.clean), team, 3)
    return list(zip(FOCUS_TAGS, names))


def label_combinations(spark: SparkSession, root: str,
                       focus: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    p = pipeline(spark, root)
    focus = focus or default_focus(p)
    return an.with_combination(p.plays, focus).select("game_id", "event_no", "combination")


def _combination_scoring(spark: SparkSession, root: str, focus, players, by_stint) -> DataFrame:
    p = pipeline(spark, root)
    focus = focus or default_focus(p)
    players = players or [name for _, name in focus]
    labelled = an.with_combination(p.player_plays, focus)
    return an.combination_scoring(labelled, players, by_stint=by_stint)


def combination_scoring(spark: SparkSession, root: str, focus=None, players=None) -> DataFrame:
    return _combination_scoring(spark, root, focus, players, by_stint=False)


def combination_scoring_by_stint(spark: SparkSession, root: str, focus=None,
                                 players=None) -> DataFrame:
    return _combination_scoring(spark, root, focus, players, by_stint=True)


def combination_scoring_trimmed(spark: SparkSession, root: str, limit: float = 10,
                                focus=None, players=None) -> DataFrame:
    return an.trim_outliers(combination_scoring(spark, root, focus, players),
                            "total_pts_scored", limit)


def player_photo_lookup(spark: SparkSession, root: str,
                        names: Sequence[str] | None = None) -> DataFrame:
    """Photo address per name; by default every player seen on court."""
    if names is None:
        wanted = (st.explode_players(pipeline(spark, root).plays)
                  .select(F.col("player").alias("name")).distinct())
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "name string")
    return an.player_photo_lookup(tables.read_players(spark, root), wanted)


# -- what players change --------------------------------------------------------

def adjusted_plus_minus(spark: SparkSession, root: str, penalty: float = 1000.0) -> DataFrame:
    """Every player's rating by the margin they bring, others on court accounted for."""
    return impact.adjusted_plus_minus(cut_lineage(lineup_stint_scoring(spark, root)), penalty)


def teammate_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each player's own scoring with and without every teammate on court."""
    return impact.teammate_effect(pipeline(spark, root).plays)


def stint_fatigue_delta(spark: SparkSession, root: str) -> DataFrame:
    """Made-shot rate in the last against the first minute of stints, with an interval."""
    return shooting.stint_fatigue_delta(pipeline(spark, root).player_plays)


def peak_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The minute per stint and per game after which each player's scoring drops most clearly."""
    return shooting.peak_minutes(pipeline(spark, root).player_plays)


def shot_difficulty_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Made shots per stint minute beside what shots of that distance usually yield."""
    return shooting.shot_difficulty_fatigue(pipeline(spark, root).player_plays)


def fatigue_model(spark: SparkSession, root: str) -> DataFrame:
    """What each minute on court does to the chance to make a shot, all else equal."""
    return shooting.fatigue_model(pipeline(spark, root).player_plays)


def resolve_players(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary id of every player name and team in the feed."""
    return nm.resolve_players(tables.read_play_by_play(spark, root), tables.read_players(spark, root))


def clutch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each player late in close games against the rest of the time."""
    return sn.clutch_performance(st.explode_players(pipeline(spark, root).plays))


def possession_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's points for and against per 100 possessions and season."""
    p = pipeline(spark, root)
    return sn.possession_ratings(p.scored_events, p.games)


def rest_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each player's playing time, scoring and shooting by days of rest."""
    p = pipeline(spark, root)
    rows = cut_lineage(st.stints_and_actions(p.player_plays))
    totals = an.player_game_totals(an.minute_box_score(rows, an.ACTOR))
    return sn.rest_effect(st.player_minutes_played(rows), totals, tables.read_game_logs(spark, root), p.games)


def printed_totals_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counted points and rebounds beside the running totals that the feed prints."""
    return sn.printed_totals_audit(pipeline(spark, root).scored_events)


# -- forecasts ------------------------------------------------------------------

def played_seasons(spark: SparkSession, root: str) -> list[int]:
    """The seasons that have events, oldest first."""
    played = tables.read_play_by_play(spark, root).select("game_id").distinct()
    rows = resolve_games(spark, root).join(played, "game_id", "left_semi").select("season").distinct().collect()
    return sorted(row["season"] for row in rows if row["season"] is not None)


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Home's chance to win before every event of the latest season, learned from earlier
    ones.  Without an earlier season there are no rows."""
    *earlier, latest = played_seasons(spark, root) or [None]
    scored = pipeline(spark, root, seasons=[latest]).scored_events
    if not earlier:
        return forecasts.win_probability(scored.limit(0), {"lead": 0.0, "urgent_lead": 0.0, "home": 0.0})
    past = pipeline(spark, root, seasons=earlier).scored_events
    game = Window.partitionBy("game_id")
    final = past.withColumns({"home_points": F.sum("shot_home").over(game), "away_points": F.sum("shot_away").over(game)})
    return forecasts.win_probability(scored, forecasts.train_win_model(final))


def points_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Points that each player should score in each game of the latest season, given the
    time on court; the log tells the error beside that of a constant forecast."""
    *earlier, latest = played_seasons(spark, root) or [None]
    p = pipeline(spark, root)
    rows = cut_lineage(st.stints_and_actions(p.player_plays))
    time = st.player_minutes_played(rows).groupBy("player", "game_id").agg(F.sum("stint_secs").alias("stint_secs"))
    totals = an.player_game_totals(an.minute_box_score(rows, an.ACTOR)).select("player", "game_id", "points")
    games = cut_lineage(time.join(totals, ["player", "game_id"], "left").na.fill(0, ["points"])
                        .join(p.games.select("game_id", "season"), "game_id"))
    past = games.where(F.col("season").isin(earlier))
    scored = games.where(F.col("season") == latest if earlier else F.lit(False))
    forecast = forecasts.points_forecast(scored, forecasts.scoring_rates(past))
    constant = past.agg(F.avg("points")).first()[0]
    errors = forecasts.forecast_errors(forecast, constant or 0.0).first()
    LOG.info("points forecast: %d player games, error %s, always %s points: error %s",
             errors["n"], errors["error"], constant, errors["constant_error"])
    return forecast


# -- stored tables ------------------------------------------------------------

def table_location(spark: SparkSession, name: str, root: str) -> str:
    """Folder of a stored table under the work folder, one per input folder,
    so tables built from different inputs never mix."""
    digest = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/tables/{name}-{digest}"


def materialize_player_plays(spark: SparkSession, root: str) -> DataFrame:
    """Player-play rows of every game stored by season and read back."""
    p = pipeline(spark, root)
    return storage.materialize_player_plays(p, table_location(spark, "player_plays", root))


def season_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stored player-play table built season by season, resuming after a stop."""
    apply_settings(spark)
    return storage.season_backfill(tables.read_play_by_play(spark, root),
                                   tables.read_game_logs(spark, root),
                                   table_location(spark, "player_plays_by_season", root))


def append_new_games(spark: SparkSession, root: str) -> DataFrame:
    """Add the player-play rows of games not yet stored; stored games stay."""
    apply_settings(spark)
    return storage.append_new_games(tables.read_play_by_play(spark, root),
                                    tables.read_game_logs(spark, root),
                                    table_location(spark, "player_plays_appended", root))


def fatigue_report(spark: SparkSession, root: str) -> DataFrame:
    """All fatigue profiles, from the stored player-play table after newly delivered games
    have been added to it."""
    apply_settings(spark)
    stored = storage.append_new_games(tables.read_play_by_play(spark, root), tables.read_game_logs(spark, root),
                                      table_location(spark, "player_plays_reported", root))
    return an.fatigue_report(stored)


def event_store_merge(spark: SparkSession, root: str, batches: int = 4,
                      buckets: int = storage.EVENT_STORE_BUCKETS) -> DataFrame:
    """Cleaned events kept by upserting raw batches into a keyed store.

    ``buckets`` hash-partitions the store by game; a batch rewrites only the
    buckets of the games it carries, so larger stores want more buckets.
    """
    apply_settings(spark)
    return storage.event_store_merge(tables.read_play_by_play(spark, root),
                                     tables.read_game_logs(spark, root),
                                     table_location(spark, f"event_store-{buckets}", root),
                                     batches, buckets=buckets)


# -- statistics of the plots ----------------------------------------------------

MEAN_COLUMNS = [f"mean_{m}" for m in stats.MEASURES]


def _stint_points(profile: DataFrame, stint_limit: int) -> DataFrame:
    rows = profile.where((F.col("stint") < stint_limit) & F.col("minute_cat").isNotNull())
    return stats.measures_long(rows, ["player", "stint"], "minute_cat")


def smooth_trend(spark: SparkSession, root: str, stint_limit: int = 6) -> DataFrame:
    """Local quadratic trend of each stint's minute profile per player and measure."""
    points = _stint_points(stint_minute_profile(spark, root), stint_limit)
    return stats.smooth_trend(points, ["player", "stint", "measure"])


def on_court_trend(spark: SparkSession, root: str, stint_limit: int = 6) -> DataFrame:
    """The same trend over the on-court stint-minute profiles."""
    points = _stint_points(on_court_stint_profile(spark, root), stint_limit)
    return stats.smooth_trend(points, ["player", "stint", "measure"])


def smooth_band(spark: SparkSession, root: str, stint_limit: int = 6,
                level: float = 0.95) -> DataFrame:
    """Standard error and confidence ribbon around each stint-minute trend."""
    points = _stint_points(stint_minute_profile(spark, root), stint_limit)
    return stats.smooth_band(points, ["player", "stint", "measure"], level=level)


def trend_ribbons(spark: SparkSession, root: str, stint_limit: int = 6) -> DataFrame:
    """Trend with a 95% ribbon for the whole-game profile (``curve`` game), the same of
    everything on court (on_court_game), and the on-court stint profiles (on_court_stint)."""
    p = pipeline(spark, root)
    on_court = cut_lineage(an.minute_box_score(p.player_plays, an.ON_COURT))
    whole = {"game": an.minute_box_score(p.player_plays, an.ACTOR), "on_court_game": on_court}
    bands = []
    for curve, box in whole.items():
        points = stats.measures_long(an.game_minute_profile(box), ["player"], "total_minutes_game")
        bands.append(stats.smooth_band(points, ["player", "measure"])
                     .withColumns({"curve": F.lit(curve), "stint": F.lit(None).cast("long")}))
    points = _stint_points(an.stint_minute_profile(on_court), stint_limit)
    bands.append(stats.smooth_band(points, ["player", "stint", "measure"]).withColumn("curve", F.lit("on_court_stint")))
    columns = ["curve", "player", "stint", "measure", "grid_index", "x", "fitted", "se", "lower", "upper"]
    return reduce(DataFrame.unionByName, bands).select(*columns)


def game_fatigue_trend(spark: SparkSession, root: str, lo: float = 0.0,
                       hi: float = 3.0) -> DataFrame:
    """Trend by active minute of the game, inputs and fit squeezed into [lo, hi]."""
    profile = stats.clamp_columns(game_minute_profile(spark, root), MEAN_COLUMNS, lo, hi)
    points = stats.measures_long(profile, ["player"], "total_minutes_game")
    trend = stats.smooth_trend(points, ["player", "measure"])
    return stats.clamp_columns(trend, ["fitted"], lo, hi)


def clamp_values(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 3.0) -> DataFrame:
    """Game-minute profile with every mean moved into [lo, hi]."""
    return stats.clamp_columns(game_minute_profile(spark, root), MEAN_COLUMNS, lo, hi)


def value_density(spark: SparkSession, root: str, points: int = 512) -> DataFrame:
    """Violin densities of minute points per player and focus combination."""
    scored = combination_scoring_trimmed(spark, root)
    return stats.value_density(scored, ["player", "combination"], "total_pts_scored",
                               scale_by=["player"], points=points)
