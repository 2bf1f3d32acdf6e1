-- uses: explode_players, game_clock
-- Stints of consecutive plays per game and player, with their timing.
WITH x AS (
  SELECT e.*, g.game_secs, CASE WHEN e.side = 'Home' THEN 0 ELSE 1 END AS side_rank
  FROM explode_players AS e JOIN game_clock AS g ON g.game_id = e.game_id AND g.event_no = e.event_no
), f AS (
  SELECT x.*, coalesce(play_no <> lag(play_no) OVER w + 1, false) AS player_subbed
  FROM x WINDOW w AS (PARTITION BY game_id, player ORDER BY play_no, side_rank)
), s AS (
  SELECT f.*, 1 + CAST(sum(CAST(player_subbed AS INTEGER)) OVER (PARTITION BY game_id, player
              ORDER BY play_no, side_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stint
  FROM f
), t AS (
  SELECT s.*, min(game_secs) OVER (PARTITION BY game_id, player, stint) AS time_at_start,
         max(game_secs) OVER (PARTITION BY game_id, player, stint) AS time_at_end
  FROM s
)
SELECT game_id, event_no, player, side, player_subbed, stint, time_at_start, time_at_end,
       time_at_end - time_at_start AS time_stint_secs,
       CAST(time_at_end - time_at_start AS DOUBLE) / 60 AS time_stint_mins,
       game_secs - time_at_start AS time_since_start
FROM t
