-- uses: clean_events
-- Seconds elapsed in the game: 720-second quarters, 300-second overtimes.
SELECT game_id, event_no, period,
       CAST(CASE WHEN period >= 6 THEN 2880 + (period - 5) * 300 ELSE (period - 1) * 720 END
            + CASE WHEN period >= 5 THEN 300 ELSE 720 END
            - (60 * minutes_left + seconds_left) AS BIGINT) AS game_secs
FROM clean_events
