-- First feed rule each delivered raw row breaks; rows breaking none are left out.
SELECT game_id, ingest_seq, rule FROM (
  SELECT game_id, ingest_seq,
         CASE WHEN period < 1 THEN 1
              WHEN minutes_left < 0 OR seconds_left < 0 OR seconds_left > 59 THEN 2
              WHEN (period <= 4 AND 60 * minutes_left + seconds_left > 720)
                OR (period >= 5 AND 60 * minutes_left + seconds_left > 300) THEN 3
              WHEN NOT coalesce(clock = CAST(minutes_left AS VARCHAR) || ':' || lpad(CAST(seconds_left AS VARCHAR), 2, '0')
                   OR (minutes_left < 10
                       AND clock = '0' || CAST(minutes_left AS VARCHAR) || ':' || lpad(CAST(seconds_left AS VARCHAR), 2, '0')),
                   false) THEN 4
              WHEN event_type NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 18) THEN 5
              WHEN (player1 IS NOT NULL AND team1 IS NULL) OR (player2 IS NOT NULL AND team2 IS NULL)
                OR (player3 IS NOT NULL AND team3 IS NULL) THEN 6
              WHEN coalesce(home_text = '', false) OR coalesce(away_text = '', false) THEN 7
         END AS rule
  FROM play_by_play
) AS r
WHERE rule IS NOT NULL
