-- uses: minute_box_score
-- Output by the k-th active minute of a player's game, across games.
WITH b AS (SELECT *, row_number() OVER (PARTITION BY player, game_id ORDER BY stint NULLS LAST, minute_cat NULLS LAST) AS total_minutes_game FROM minute_box_score)
SELECT player, total_minutes_game, count(*) AS n,
       avg(CAST(total_rebounds AS DOUBLE)) AS mean_rebounds, stddev_samp(total_rebounds) AS sd_rebounds,
       avg(CAST(total_2pt_made AS DOUBLE)) AS mean_2pt_made, stddev_samp(total_2pt_made) AS sd_2pt_made,
       avg(CAST(total_3pt_made AS DOUBLE)) AS mean_3pt_made, stddev_samp(total_3pt_made) AS sd_3pt_made,
       avg(CAST(total_ft_made AS DOUBLE)) AS mean_ft_made, stddev_samp(total_ft_made) AS sd_ft_made
FROM b
GROUP BY player, total_minutes_game
HAVING count(*) >= 10
