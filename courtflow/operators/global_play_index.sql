-- uses: index_plays
-- One dense play id over all games, by game id as text, then event.
SELECT game_id, event_no,
       row_number() OVER (ORDER BY CAST(game_id AS VARCHAR), event_no) AS global_play
FROM index_plays
