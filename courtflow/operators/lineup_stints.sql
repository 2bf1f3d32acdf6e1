-- uses: index_plays, attach_lineups, order_free_throws
-- Lineup changes and runs of unchanged ten-player lineups in play order.
WITH p AS (
  SELECT i.game_id, i.event_no, o.play_order, a.lineup_home, a.lineup_away
  FROM index_plays AS i
  JOIN attach_lineups AS a ON a.game_id = i.game_id AND a.event_no = i.event_no
  JOIN order_free_throws AS o ON o.game_id = i.game_id AND o.event_no = i.event_no
), c AS (
  SELECT p.*, coalesce(lineup_home <> lag(lineup_home) OVER w OR lineup_away <> lag(lineup_away) OVER w,
                       false) AS lineup_change
  FROM p WINDOW w AS (PARTITION BY game_id ORDER BY play_order)
)
SELECT game_id, event_no, play_order, lineup_change,
       CAST(sum(CAST(lineup_change AS INTEGER)) OVER (PARTITION BY game_id ORDER BY play_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS lineup_stint
FROM c
