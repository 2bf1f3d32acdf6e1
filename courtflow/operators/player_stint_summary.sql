-- uses: player_stints
-- Games, stints, mean and longest stint per player.
WITH s AS (
  SELECT game_id, player, side, stint, max(time_stint_mins) AS mins
  FROM player_stints GROUP BY game_id, player, side, stint
)
SELECT player, count(DISTINCT game_id) AS games, count(*) AS stints, avg(mins) AS mean_stint_mins,
       max(mins) AS max_stint_mins, max(stint) AS max_stint
FROM s GROUP BY player
