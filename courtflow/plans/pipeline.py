"""The play-by-play pipeline: raw logs and events to player-play rows.

Stages, each a DataFrame built lazily so Catalyst plans the whole job:

1. ``games``            one row per game with home and away team
2. ``clean``            deduplicated events numbered in arrival order
3. ``events``           + score, clock, margin, substitution chances,
                        free-throw play order, adjusted score, shot flags
4. ``lineups``          + the five on court per side at every event
5. ``plays``            events with an acting player, numbered, with
                        lineup runs
6. ``player_plays``     one row per play and on-court player with stint,
                        stint timing and stint minute

Stage 2 is shuffled by ``game_id`` once; everything after it is keyed by
``game_id`` first, so the windows, joins and aggregates of stages 3-6 reuse that
partitioning and add no shuffle of the events.  From stage 4 on the plan branches
(starters, substitutions and events come from the same rows), so stage 2 is
checkpointed there.  Jobs that need no lineups use ``cleaned`` and
``scored_events``: they write nothing and scan only the columns they need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.operators import events as ev
from courtflow.operators import lineups as lu
from courtflow.operators import stints as st
from courtflow.session import partitions_for
from courtflow.sources.store import cut_lineage


def select_games(game_logs: DataFrame, teams: Sequence[str] | None = None,
                 seasons: Sequence[int] | None = None) -> DataFrame:
    """Resolved games, optionally only those of the given teams and seasons."""
    games = ev.resolve_games(game_logs)
    if teams is None and seasons is None:
        return games
    if seasons is None:
        return games.where(F.col("home_team").isin(list(teams)) | F.col("away_team").isin(list(teams)))
    if teams is None:
        return games.where(F.col("season").isin(list(seasons)))
    return ev.games_for_teams(games, teams, seasons)


@dataclass
class Pipeline:
    """Lazily built stages of the pipeline over one set of games.

    ``play_by_play`` may hold more games than ``games``; when a selection is
    given, only the selected games' events enter the job (a semi-join placed
    before the first shuffle).
    """

    play_by_play: DataFrame
    games: DataFrame
    restrict: bool = False
    uniform_minutes: bool = False
    # Share of all games that are in ``games``; sizes the partitions of a selection.
    share: float = 1.0

    @classmethod
    def from_tables(cls, play_by_play: DataFrame, game_logs: DataFrame,
                    teams: Sequence[str] | None = None, seasons: Sequence[int] | None = None,
                    uniform_minutes: bool = False) -> "Pipeline":
        games = select_games(game_logs, teams, seasons)
        if teams is None and seasons is None:
            return cls(play_by_play, games, uniform_minutes=uniform_minutes)
        share = games.count() / max(1, select_games(game_logs).count())
        return cls(play_by_play, games, True, uniform_minutes, share)

    @cached_property
    def cleaned(self) -> DataFrame:
        raw = self.play_by_play
        partitions = partitions_for(raw, self.share)
        if self.restrict:
            raw = raw.join(self.games.select("game_id"), "game_id", "left_semi")
        return ev.clean_events(raw, self.games, partitions)

    @cached_property
    def clean(self) -> DataFrame:
        return cut_lineage(self.cleaned)

    @cached_property
    def scored_events(self) -> DataFrame:
        return self._with_values(self.cleaned)

    @cached_property
    def events(self) -> DataFrame:
        return self._with_values(self.clean)

    @staticmethod
    def _with_values(clean: DataFrame) -> DataFrame:
        df = ev.with_shot_points(clean)
        df = ev.with_running_score(df)
        df = ev.with_game_clock(df)
        df = ev.with_score_margin(df)
        df = ev.with_sub_chances(df)
        df = ev.with_free_throw_order(df)
        df = ev.with_adjusted_score(df)
        return ev.with_play_flags(df)

    @cached_property
    def first_substitutions(self) -> DataFrame:
        return lu.first_substitutions(self.clean)

    @cached_property
    def starters(self) -> DataFrame:
        return lu.period_starters(self.clean)

    @cached_property
    def starters_wide(self) -> DataFrame:
        return lu.period_starters_wide(self.starters)

    @cached_property
    def substitution_lineups(self) -> DataFrame:
        return lu.substitution_lineups(self.clean, self.starters)

    @cached_property
    def lineups(self) -> DataFrame:
        return lu.with_lineups(self.events, self.starters_wide, self.substitution_lineups)

    @cached_property
    def plays(self) -> DataFrame:
        return st.with_lineup_stints(st.index_plays(self.lineups))

    @cached_property
    def player_plays(self) -> DataFrame:
        df = st.with_player_stints(st.explode_players(self.plays))
        return st.with_minute_buckets(df, uniform=self.uniform_minutes)


# The player-play table of the full job, in its stored column order.
PLAYER_EVENT_COLUMNS = [
    "game_id", "event_type", "action_type", "home_team", "away_team",
    "team1", "team2", "team3", "period", "clock", "game_secs", "play_no",
    "player1", "player2", "player3", "home_text", "away_text", "text",
    "pts_home", "pts_away", "shot_home", "shot_away",
    "margin_before_home", "margin_before_away", "can_sub", "sub_window",
    "new_pts_home", "new_pts_away", "lineups", "side", "player",
    "lineup_change", "player_subbed", "lineup_stint", "stint",
    "time_at_start", "time_at_end", "time_stint_secs", "time_stint_mins",
    "time_since_start", "minute_cat", "score_change", "is_3pt_made", "is_2pt_made",
    "is_ft_made", "is_rebound",
]


def player_event_table(pipeline: Pipeline) -> DataFrame:
    """The job's final table: one row per play and on-court player with the
    event's score, clock, flags, both lineups (home five then away five) and
    the player's stint, stint timing and stint minute."""
    df = pipeline.player_plays.withColumn("lineups", F.concat("lineup_home", "lineup_away"))
    return df.select(*PLAYER_EVENT_COLUMNS)


# Columns of the stored player-play table read back by the analyses.
STORED_COLUMNS = [
    "season", "game_id", "event_no", "play_no", "side", "player", "player1", "event_type",
    "game_secs", "stint", "minute_cat", "score_change", "is_2pt_made", "is_3pt_made",
    "is_ft_made", "is_rebound",
]


def stored_player_plays(pipeline: Pipeline) -> DataFrame:
    """Player-play rows in the stored layout, with the game's season."""
    seasons = pipeline.games.select("game_id", "season")
    return pipeline.player_plays.join(seasons, "game_id", "left").select(*STORED_COLUMNS)
