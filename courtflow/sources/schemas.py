"""Declared schemas of the three input tables.

Reading with a declared schema keeps jobs independent of what a file happens
to carry and lets Spark prune columns before decoding them.
"""

from pyspark.sql import types as T

GAME_LOGS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("team", T.StringType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

PLAY_BY_PLAY = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("raw_event_no", T.IntegerType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("clock", T.StringType()),
    T.StructField("minutes_left", T.IntegerType()),
    T.StructField("seconds_left", T.IntegerType()),
    T.StructField("player1", T.StringType()),
    T.StructField("player2", T.StringType()),
    T.StructField("player3", T.StringType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("team3", T.StringType()),
    T.StructField("home_text", T.StringType()),
    T.StructField("away_text", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("photo_url", T.StringType()),
    T.StructField("headshot_url", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("first_season", T.IntegerType()),
])

# Columns of the raw feed that identify a delivered event's content; the
# delivery bookkeeping (ingest_seq, event_ts, received_at) is left out.
EVENT_CONTENT_COLUMNS = [
    "game_id", "raw_event_no", "event_type", "action_type", "period", "clock",
    "minutes_left", "seconds_left", "player1", "player2", "player3",
    "team1", "team2", "team3", "home_text", "away_text",
]

SCHEMAS = {"game_logs": GAME_LOGS, "play_by_play": PLAY_BY_PLAY, "players": PLAYERS}
