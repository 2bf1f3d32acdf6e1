-- uses: player_stints, clean_events, classify_plays
-- The minute after which a player's scoring drops most clearly, second by second.
WITH p AS (
  SELECT s.game_id, s.player, s.stint, s.side, s.time_stint_secs, s.time_since_start,
         CASE WHEN e.player1 = s.player THEN 2 * coalesce(c.is_2pt_made, 0) + 3 * coalesce(c.is_3pt_made, 0)
              + coalesce(c.is_ft_made, 0) ELSE 0 END AS points
  FROM player_stints AS s
  JOIN clean_events AS e ON e.game_id = s.game_id AND e.event_no = s.event_no
  JOIN classify_plays AS c ON c.game_id = s.game_id AND c.event_no = s.event_no
), one AS (
  SELECT * FROM p WHERE (game_id, player) IN (SELECT (game_id, player) FROM p GROUP BY game_id, player HAVING count(DISTINCT side) = 1)
), d AS (SELECT DISTINCT game_id, player, stint, time_stint_secs AS secs FROM one
), o AS (
  SELECT d.*, (SELECT coalesce(sum(x.secs), 0) FROM d AS x WHERE x.game_id = d.game_id AND x.player = d.player AND x.stint < d.stint) AS earlier
  FROM d
), spans AS (
  SELECT 'stint' AS span, o.*, 0 AS start FROM o UNION ALL SELECT 'game', o.*, earlier FROM o
), seconds AS (        -- the second that ends at time t
  SELECT span, player, unnest(range(CAST(start AS BIGINT) + 1, CAST(start AS BIGINT) + secs + 1)) AS t, 1 AS secs, 0 AS points FROM spans
  UNION ALL
  SELECT s.span, s.player, s.start + one.time_since_start, 0, one.points
  FROM spans AS s JOIN one ON one.game_id = s.game_id AND one.player = s.player AND one.stint = s.stint
), m AS (
  SELECT span, player, greatest(1, CAST(ceil(t / 60.0) AS BIGINT)) AS k, sum(secs) AS secs, sum(points) AS points
  FROM seconds GROUP BY ALL
), c AS (
  SELECT span, player, k, sum(secs) OVER w AS b, sum(points) OVER w AS pb,
         sum(secs) OVER (PARTITION BY span, player) AS s, sum(points) OVER (PARTITION BY span, player) AS p
  FROM m WINDOW w AS (PARTITION BY span, player ORDER BY k)
), r AS (
  SELECT span, player, k, 60 * pb / b AS rate_before, 60 * (p - pb) / (s - b) AS rate_after,
         CAST(pb * (s - b) - (p - pb) * b AS DOUBLE) ** 2 / (CAST(b AS DOUBLE) * CAST(s - b AS DOUBLE)) AS weight
  FROM c WHERE b > 0 AND s > b AND pb * (s - b) > (p - pb) * b
), best AS (SELECT *, row_number() OVER (PARTITION BY span, player ORDER BY weight DESC, k) AS n FROM r)
SELECT a.span, a.player, b.k AS peak_minutes, b.rate_before, b.rate_after
FROM (SELECT DISTINCT span, player FROM spans) AS a
LEFT JOIN best AS b ON b.span = a.span AND b.player = a.player AND b.n = 1
