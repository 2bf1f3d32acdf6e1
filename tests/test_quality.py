"""Feed checks on small invented rows that break each rule once."""

from __future__ import annotations

import datetime as dt

from courtflow.operators import quality
from courtflow.sources import schemas

T0 = dt.datetime(2020, 1, 1, 20, 0, 0)


def raw_event(seq, **kw):
    """A well-formed raw event (made up for the test), with overrides."""
    row = dict(game_id=1, ingest_seq=seq, raw_event_no=seq, event_type=1, action_type=1,
               period=1, clock="11:40", minutes_left=11, seconds_left=40,
               player1="Ann Lee", player2=None, player3=None, team1="AAA", team2=None, team3=None,
               home_text="Lee 3PT Shot", away_text=None, event_ts=T0, received_at=T0)
    row.update(kw)
    return tuple(row[f.name] for f in schemas.PLAY_BY_PLAY.fields)


def test_each_rule_is_found_first(spark):
    rows = [
        raw_event(1),                                                  # fine
        raw_event(2, clock="9:05", minutes_left=9, seconds_left=5),    # fine, short clock
        raw_event(3, clock="09:05", minutes_left=9, seconds_left=5),   # fine, padded clock
        raw_event(4, period=0, seconds_left=99),                       # 1 before 2
        raw_event(5, seconds_left=60, clock="11:60"),                  # 2
        raw_event(6, minutes_left=13, seconds_left=0, clock="13:00"),  # 3
        raw_event(7, period=5, minutes_left=6, seconds_left=0, clock="6:00"),  # 3 in overtime
        raw_event(8, clock="11:4"),                                    # 4
        raw_event(9, clock="011:40"),                                  # 4: extra zero only under ten
        raw_event(10, event_type=14),                                  # 5
        raw_event(11, player3="Bo Kim"),                               # 6
        raw_event(12, away_text=""),                                   # 7
        raw_event(13, home_text=None, away_text=None),                 # fine: NULL text is allowed
    ]
    df = spark.createDataFrame(rows, schemas.PLAY_BY_PLAY)
    passed, quarantined = quality.split_valid(df)
    found = {r["ingest_seq"]: r["rule"] for r in quarantined.collect()}
    assert found == {4: 1, 5: 2, 6: 3, 7: 3, 8: 4, 9: 4, 10: 5, 11: 6, 12: 7}
    assert sorted(r["ingest_seq"] for r in passed.collect()) == [1, 2, 3, 13]
    assert passed.columns == df.columns


def test_game_log_issues(spark):
    d = dt.date(2020, 1, 1)
    rows = [  # made-up logs
        (2020, 1, 10, d, "AAA", "BBB", "H", "Regular Season", "A", T0),
        (2020, 2, 10, d, "BBB", "AAA", "A", "Regular Season", "B", T0),
        (2020, 3, 10, d, "BBB", "AAA", "A", "Regular Season", "B", T0),  # repeat counts once
        (2020, 4, 11, d, "AAA", "BBB", "H", "Regular Season", "A", T0),  # one side only
        (2020, 5, 12, d, "AAA", "BBB", "H", "Regular Season", "A", T0),
        (2020, 6, 12, d, "BBB", "AAA", "H", "Regular Season", "B", T0),  # two home
        (2020, 7, 13, d, "AAA", "BBB", "H", "Regular Season", "A", T0),
        (2021, 8, 13, d, "BBB", "CCC", "A", "Regular Season", "B", T0),  # mismatch, seasons
        (2020, 9, 14, d, "AAA", "BBB", "H", "Regular Season", "A", T0),
        (2020, 10, 14, d, "CCC", "AAA", "A", "Regular Season", "C", T0),
        (2020, 11, 14, d, "DDD", "AAA", "A", "Regular Season", "D", T0),  # many teams, two away
    ]
    df = spark.createDataFrame(rows, schemas.GAME_LOGS)
    found = sorted((r["game_id"], r["issue"]) for r in quality.validate_game_logs(df).collect())
    assert found == [(11, "one_side"), (12, "two_home"), (13, "mismatch"),
                     (13, "season_conflict"), (14, "many_teams"), (14, "two_away")]


def test_correction_log_and_audit(spark):
    rows = [
        raw_event(1, raw_event_no=7),
        raw_event(1, raw_event_no=7),                                   # verbatim repeat
        raw_event(2, raw_event_no=7, received_at=T0 + dt.timedelta(minutes=9)),  # same content
        raw_event(3, raw_event_no=8),
        raw_event(4, raw_event_no=8, home_text="Lee 3PT Shot "),        # trailing space
        raw_event(5, raw_event_no=9, player2=None),
        raw_event(6, raw_event_no=9, player2=None),                     # NULL equals NULL
    ]
    df = spark.createDataFrame(rows, schemas.PLAY_BY_PLAY)
    log = {r["raw_event_no"]: (r["deliveries"], r["changed"], r["first_seq"], r["last_seq"])
           for r in quality.correction_log(df).collect()}
    assert log == {7: (2, False, 1, 2), 8: (2, True, 3, 4), 9: (2, False, 5, 6)}
    audit = quality.duplicate_delivery_audit(df).collect()[0].asDict()
    assert audit == {"game_id": 1, "rows": 7, "exact_repeats": 1, "resent": 3, "kept": 3}


def test_late_arrivals(spark):
    rows = [
        raw_event(1, received_at=T0 + dt.timedelta(minutes=5)),           # exactly the limit
        raw_event(2, received_at=T0 + dt.timedelta(minutes=5, microseconds=1)),
        raw_event(3, event_ts=None),
        raw_event(4, received_at=T0 + dt.timedelta(hours=2, seconds=3, microseconds=999999)),
    ]
    df = spark.createDataFrame(rows, schemas.PLAY_BY_PLAY)
    r = quality.late_arrival_report(df).collect()[0].asDict()
    assert r == {"game_id": 1, "rows": 4, "timed": 3, "late": 2, "max_delay_secs": 7203}


def test_table_summary_counts(spark):
    rows = [raw_event(1), raw_event(2, player1=None, team1=None), raw_event(3)]
    df = spark.createDataFrame(rows, schemas.PLAY_BY_PLAY)
    out = {r["column_name"]: r for r in quality.table_summary(df, "play_by_play").collect()}
    assert [out[c]["position"] for c in df.columns] == list(range(1, len(df.columns) + 1))
    assert out["player1"]["nulls"] == 1 and out["player1"]["distinct_values"] == 1
    assert out["ingest_seq"]["type"] == "bigint" and out["ingest_seq"]["distinct_values"] == 3
    assert out["event_ts"]["type"] == "timestamp_ntz"
    assert all(r["rows"] == 3 for r in out.values())
