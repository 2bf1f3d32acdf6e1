-- uses: clean_events, shot_points
-- Final points per side and number of periods of each game with events.
SELECT c.game_id, max(c.home_team) AS home_team, max(c.away_team) AS away_team,
       CAST(sum(s.shot_home) AS BIGINT) AS home_points,
       CAST(sum(s.shot_away) AS BIGINT) AS away_points,
       max(c.period) AS periods
FROM clean_events AS c JOIN shot_points AS s ON s.game_id = c.game_id AND s.event_no = c.event_no
GROUP BY c.game_id
