-- uses: player_stints
-- Stint minute in even sixty-second buckets.
SELECT game_id, event_no, side, player,
       CAST(CASE WHEN time_since_start >= 0
                 THEN greatest(1, ceil(CAST(time_since_start AS DOUBLE) / 60)) END AS INTEGER) AS minute_cat
FROM player_stints
