-- uses: player_stints
-- Stints, summed stint seconds and plays per game, player and side.
WITH s AS (
  SELECT game_id, player, side, stint, max(time_stint_secs) AS secs, count(*) AS plays
  FROM player_stints GROUP BY game_id, player, side, stint
)
SELECT game_id, player, side, count(*) AS stints, CAST(sum(secs) AS BIGINT) AS stint_secs,
       CAST(sum(plays) AS BIGINT) AS plays
FROM s GROUP BY game_id, player, side
