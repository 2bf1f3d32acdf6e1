-- uses: clean_events, shot_points
-- Per game with events: kept raw events and points of each side.
SELECT c.game_id, count(*) AS events, sum(s.shot_home) AS home_points, sum(s.shot_away) AS away_points
FROM clean_events AS c JOIN shot_points AS s ON s.game_id = c.game_id AND s.event_no = c.event_no
GROUP BY c.game_id
