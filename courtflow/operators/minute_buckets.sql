-- uses: player_stints
-- Stint minute in the feed's irregular buckets.
SELECT game_id, event_no, side, player,
       CAST(CASE WHEN time_since_start BETWEEN 0 AND 1200
                 THEN greatest(1, ceil(CAST(time_since_start AS DOUBLE) / 60))
                 WHEN time_since_start BETWEEN 1221 AND 1460
                 THEN ceil(CAST(time_since_start - 20 AS DOUBLE) / 60) END AS INTEGER) AS minute_cat
FROM player_stints
