-- uses: shot_points
-- Inclusive running points per side in event order.
SELECT game_id, event_no,
       CAST(sum(shot_home) OVER w AS BIGINT) AS pts_home,
       CAST(sum(shot_away) OVER w AS BIGINT) AS pts_away
FROM shot_points
WINDOW w AS (PARTITION BY game_id ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
