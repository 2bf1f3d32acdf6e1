-- uses: clean_events
-- Events with an acting player, numbered densely per game.
SELECT game_id, event_no, row_number() OVER (PARTITION BY game_id ORDER BY event_no) AS play_no
FROM clean_events WHERE player1 IS NOT NULL
