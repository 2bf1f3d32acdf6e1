-- uses: clean_events, game_clock, shot_points, flag_sub_chances, order_free_throws
-- Score in play order; a free-throw group shows the score after its last shot.
WITH x AS (
  SELECT c.game_id, c.event_no, c.period, c.event_type, c.clock, c.home_text, c.away_text,
         g.game_secs, s.shot_home, s.shot_away, f.can_sub, o.play_order
  FROM clean_events AS c
  JOIN game_clock AS g ON g.game_id = c.game_id AND g.event_no = c.event_no
  JOIN shot_points AS s ON s.game_id = c.game_id AND s.event_no = c.event_no
  JOIN flag_sub_chances AS f ON f.game_id = c.game_id AND f.event_no = c.event_no
  JOIN order_free_throws AS o ON o.game_id = c.game_id AND o.event_no = c.event_no
), k AS (
  SELECT x.*,
         CASE WHEN clock <> '12:00' THEN CAST(game_secs AS DOUBLE)
              WHEN coalesce(contains(lower(home_text), 'technical'), false)
                OR coalesce(contains(lower(away_text), 'technical'), false) THEN game_secs + 0.5
              WHEN home_text IS NULL OR away_text IS NULL THEN NULL
              ELSE CAST(game_secs AS DOUBLE) END AS clock_key
  FROM x
), r AS (
  SELECT k.*,
         CAST(sum(can_sub) OVER (PARTITION BY game_id, period, clock_key ORDER BY play_order
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sub_window,
         CAST(sum(shot_home) OVER (PARTITION BY game_id ORDER BY play_order
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_home,
         CAST(sum(shot_away) OVER (PARTITION BY game_id ORDER BY play_order
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_away
  FROM k
), last_ft AS (
  SELECT game_id, period, clock_key, sub_window,
         arg_max(run_home, play_order) AS lh, arg_max(run_away, play_order) AS la
  FROM r WHERE event_type = 3
  GROUP BY game_id, period, clock_key, sub_window
)
SELECT r.game_id, r.event_no, r.clock_key, r.sub_window,
       coalesce(l.lh, r.run_home) AS new_pts_home, coalesce(l.la, r.run_away) AS new_pts_away
FROM r LEFT JOIN last_ft AS l
  ON l.game_id = r.game_id AND l.period = r.period
 AND l.clock_key IS NOT DISTINCT FROM r.clock_key AND l.sub_window = r.sub_window
