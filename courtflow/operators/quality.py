"""Checks and audits of the raw feed before it enters the pipeline.

All of them are aggregates or per-row predicates over the delivered rows, so
they run as one scan with map-side partial aggregation; the per-game audits
group by ``game_id`` (a game is a few hundred rows, so no group is large even
when one team plays in a big share of the games).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.sources.schemas import EVENT_CONTENT_COLUMNS

# Event types the feed defines: 1-13 and 18 (replay).
KNOWN_EVENT_TYPES = list(range(1, 14)) + [18]


def _two_digits(c: F.Column) -> F.Column:
    return F.lpad(c.cast("string"), 2, "0")


def play_by_play_rule(pbp: DataFrame) -> F.Column:
    """Number of the first feed rule a raw event breaks, NULL if none.

    1 period below 1; 2 negative minutes or seconds left, or seconds above
    59; 3 more time left than the period lasts (720 s in periods 1-4, 300 s
    from 5); 4 a clock text that is not ``M:SS`` of the numeric clock (one
    extra leading zero allowed under ten minutes); 5 an unknown event type;
    6 a named player without a team; 7 an empty description.
    """
    m, s, p = F.col("minutes_left"), F.col("seconds_left"), F.col("period")
    left = m * 60 + s
    plain = F.concat(m.cast("string"), F.lit(":"), _two_digits(s))
    clock_ok = ((F.col("clock") == plain)
                | ((m < 10) & (F.col("clock") == F.concat(F.lit("0"), plain))))
    player_without_team = F.lit(False)
    for n in (1, 2, 3):
        player_without_team = player_without_team | (
            F.col(f"player{n}").isNotNull() & F.col(f"team{n}").isNull())
    empty_text = (F.coalesce(F.col("home_text") == "", F.lit(False))
                  | F.coalesce(F.col("away_text") == "", F.lit(False)))
    return (F.when(p < 1, 1)
            .when((m < 0) | (s < 0) | (s > 59), 2)
            .when(((p <= 4) & (left > 720)) | ((p >= 5) & (left > 300)), 3)
            .when(~F.coalesce(clock_ok, F.lit(False)), 4)
            .when(~F.col("event_type").isin(KNOWN_EVENT_TYPES), 5)
            .when(player_without_team, 6)
            .when(empty_text, 7))


def with_rule(pbp: DataFrame) -> DataFrame:
    """The raw rows with ``rule``: the first feed rule broken, or NULL."""
    return pbp.withColumn("rule", play_by_play_rule(pbp))


def split_valid(pbp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, unchanged; rows breaking one, with ``rule``)."""
    ruled = with_rule(pbp)
    passed = ruled.where(F.col("rule").isNull()).drop("rule")
    quarantined = ruled.where(F.col("rule").isNotNull())
    return passed, quarantined


def validate_game_logs(game_logs: DataFrame) -> DataFrame:
    """Games whose log rows are incomplete or inconsistent, one row per issue.

    Rows equal in (game, team, opponent, location) count once.  Issues:
    ``one_side``, ``two_home``, ``two_away``, ``mismatch`` (two teams, but a
    row's opponent is not the other one), ``many_teams`` and
    ``season_conflict``.
    """
    rows = game_logs.select("game_id", "team", "opponent", "location", "season")
    per_game = rows.groupBy("game_id").agg(
        F.array_sort(F.collect_set("team")).alias("teams"),
        F.count_distinct(F.when(F.col("location") == "H", F.col("team"))).alias("home_teams"),
        F.count_distinct(F.when(F.col("location") == "A", F.col("team"))).alias("away_teams"),
        F.count_distinct("season").alias("seasons"),
        F.collect_set(F.struct("team", "opponent")).alias("pairs"))
    n_teams = F.size("teams")
    first, second = F.try_element_at("teams", F.lit(1)), F.try_element_at("teams", F.lit(2))

    def wrong_opponent(pair: F.Column) -> F.Column:
        other = F.when(pair["team"] == first, second).otherwise(first)
        return ~F.coalesce(pair["opponent"] == other, F.lit(False))

    mismatch = (n_teams == 2) & F.exists("pairs", wrong_opponent)
    issues = F.array(
        F.when(n_teams == 1, F.lit("one_side")),
        F.when(F.col("home_teams") > 1, F.lit("two_home")),
        F.when(F.col("away_teams") > 1, F.lit("two_away")),
        F.when(mismatch, F.lit("mismatch")),
        F.when(n_teams > 2, F.lit("many_teams")),
        F.when(F.col("seasons") > 1, F.lit("season_conflict")))
    return (per_game.select("game_id", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))


def correction_log(pbp: DataFrame) -> DataFrame:
    """Raw events delivered more than once and whether the content changed.

    ``changed`` compares every content column (NULL equal to NULL, text byte
    for byte).  It is computed from the smallest and largest content per
    raw event, which differ exactly when some two deliveries differ, so the
    aggregate combines map-side and keeps no list of deliveries.
    """
    content = F.struct(*[c for c in EVENT_CONTENT_COLUMNS if c not in ("game_id", "raw_event_no")])
    return (pbp.groupBy("game_id", "raw_event_no")
            .agg(F.count_distinct("ingest_seq").alias("deliveries"),
                 F.min(content).alias("_lo"), F.max(content).alias("_hi"),
                 F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"))
            .where(F.col("deliveries") >= 2)
            .select("game_id", "raw_event_no", "deliveries",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
                    "first_seq", "last_seq"))


def duplicate_delivery_audit(pbp: DataFrame) -> DataFrame:
    """Per game: delivered rows, verbatim repeats, re-sent and kept raw numbers.

    Whole rows are first reduced to distinct rows with their multiplicity
    (partitioned by game, so both aggregates share one shuffle), then
    counted per game.
    """
    columns = pbp.columns
    distinct_rows = (pbp.repartition("game_id")
                     .groupBy(*columns).agg(F.count("*").alias("_copies")))
    return (distinct_rows.groupBy("game_id")
            .agg(F.sum("_copies").alias("rows"),
                 F.count("*").alias("_distinct"),
                 F.count_distinct("ingest_seq").alias("_seqs"),
                 F.count_distinct("raw_event_no").alias("kept"))
            .select("game_id", "rows",
                    (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                    (F.col("_seqs") - F.col("kept")).alias("resent"),
                    "kept"))


def late_arrival_report(pbp: DataFrame, lateness_secs: int = 300) -> DataFrame:
    """Per game: delivered rows, timed rows, rows later than ``lateness_secs``
    after the play, and the largest delay in whole seconds (floor)."""
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_at"))
    per_game = pbp.groupBy("game_id").agg(
        F.count("*").alias("rows"),
        F.count("event_ts").alias("timed"),
        F.count_if(delay > F.lit(lateness_secs * 1_000_000)).alias("late"),
        F.max(delay).alias("_max"))
    max_secs = (F.col("_max") - F.pmod(F.col("_max"), F.lit(1_000_000))) / F.lit(1_000_000)
    return per_game.select("game_id", "rows", "timed", "late",
                           max_secs.cast("long").alias("max_delay_secs"))


def table_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: position, Spark type, rows, NULLs and distinct values.

    Each column is counted by value on its own: it is the only one read, and what
    is shuffled are its distinct values.
    """
    summaries = []
    for i, field in enumerate(df.schema.fields):
        values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        summaries.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).select(
                F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"),
                F.lit(field.dataType.simpleString()).alias("type"), "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, summaries)
