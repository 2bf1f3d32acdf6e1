-- uses: clean_events, game_clock
-- Later shots of a free-throw trip anchored to the trip's first shot.
WITH x AS (
  SELECT c.game_id, c.event_no, c.period, c.event_type, c.action_type, g.game_secs
  FROM clean_events AS c JOIN game_clock AS g ON g.game_id = c.game_id AND g.event_no = c.event_no
), a AS (
  SELECT x.game_id, x.event_no,
         CASE WHEN x.event_type = 3 AND x.action_type = 12 THEN coalesce(
                (SELECT max(y.event_no) FROM x AS y
                 WHERE y.game_id = x.game_id AND y.period = x.period AND y.game_secs = x.game_secs
                   AND y.event_type = 3 AND y.action_type = 11 AND y.event_no < x.event_no), x.event_no)
              WHEN x.event_type = 3 AND x.action_type IN (14, 15) THEN coalesce(
                (SELECT max(y.event_no) FROM x AS y
                 WHERE y.game_id = x.game_id AND y.period = x.period AND y.game_secs = x.game_secs
                   AND y.event_type = 3 AND y.action_type = 13 AND y.event_no < x.event_no), x.event_no)
              ELSE x.event_no END AS anchor
  FROM x
)
SELECT game_id, event_no, CAST(anchor AS BIGINT) AS anchor,
       row_number() OVER (PARTITION BY game_id ORDER BY anchor, event_no) AS play_order
FROM a
