-- uses: clean_events, shot_points
-- Scoring and shot flags per event, read from the home text first.
WITH x AS (
  SELECT c.game_id, c.event_no, c.event_type, coalesce(c.home_text, c.away_text) AS text,
         CASE WHEN s.shot_home > 0 OR s.shot_away > 0 THEN 1 ELSE 0 END AS score_change
  FROM clean_events AS c JOIN shot_points AS s ON s.game_id = c.game_id AND s.event_no = c.event_no
), y AS (SELECT x.*, coalesce(contains(text, '3PT'), false) AS three FROM x)
SELECT game_id, event_no, text, score_change,
       CASE WHEN NOT three AND event_type = 1 THEN 1 WHEN NOT three AND event_type = 2 THEN 0 END AS is_2pt_made,
       CASE WHEN three THEN score_change END AS is_3pt_made,
       CASE WHEN event_type = 3 THEN score_change END AS is_ft_made,
       CASE WHEN event_type = 4 AND coalesce(contains(text, 'REBOUND'), false) THEN 1 ELSE 0 END AS is_rebound
FROM y
