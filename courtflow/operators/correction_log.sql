-- Raw events delivered under two or more sequence numbers, and whether the content changed.
SELECT game_id, raw_event_no, count(DISTINCT ingest_seq) AS deliveries,
       count(DISTINCT (event_type, action_type, period, clock, minutes_left, seconds_left,
                       player1, player2, player3, team1, team2, team3, home_text, away_text)) > 1 AS changed,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM play_by_play
GROUP BY game_id, raw_event_no
HAVING count(DISTINCT ingest_seq) >= 2
