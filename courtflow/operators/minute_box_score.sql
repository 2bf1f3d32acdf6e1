-- uses: player_play_rows
-- A player's own actions per game, stint and stint minute.
SELECT player, game_id, stint, minute_cat,
       CAST(sum(is_rebound) AS BIGINT) AS total_rebounds,
       CAST(coalesce(sum(is_2pt_made), 0) AS BIGINT) AS total_2pt_made, count(is_2pt_made) AS total_2pt_attempt,
       CASE WHEN count(is_2pt_made) > 0 THEN CAST(sum(is_2pt_made) AS DOUBLE) / count(is_2pt_made) END AS perc_2pt_made,
       CAST(coalesce(sum(is_3pt_made), 0) AS BIGINT) AS total_3pt_made, count(is_3pt_made) AS total_3pt_attempt,
       CASE WHEN count(is_3pt_made) > 0 THEN CAST(sum(is_3pt_made) AS DOUBLE) / count(is_3pt_made) END AS perc_3pt_made,
       CAST(coalesce(sum(is_ft_made), 0) AS BIGINT) AS total_ft_made, count(is_ft_made) AS total_ft_attempt,
       CASE WHEN count(is_ft_made) > 0 THEN CAST(sum(is_ft_made) AS DOUBLE) / count(is_ft_made) END AS perc_ft_made
FROM player_play_rows
WHERE player = player1
GROUP BY player, game_id, stint, minute_cat
