-- uses: resolve_games
-- First delivery per (game, raw event number), numbered in arrival order.
SELECT e.game_id,
       row_number() OVER (PARTITION BY e.game_id ORDER BY e.ingest_seq) AS event_no,
       e.ingest_seq, e.raw_event_no, e.event_type, e.action_type, e.period,
       CASE WHEN length(e.clock) >= 5 THEN e.clock ELSE lpad(e.clock, 5, '0') END AS clock,
       e.minutes_left, e.seconds_left, e.player1, e.player2, e.player3,
       e.team1, e.team2, e.team3, e.home_text, e.away_text, g.home_team, g.away_team
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, raw_event_no ORDER BY ingest_seq) AS rn
      FROM play_by_play) AS e
LEFT JOIN resolve_games AS g ON g.game_id = e.game_id
WHERE e.rn = 1
