-- uses: game_minute_profile
-- Game-minute profile with every mean moved into [0, 3].
SELECT player, total_minutes_game, n,
       CASE WHEN mean_rebounds < 0 THEN 0.0 WHEN mean_rebounds > 3 THEN 3.0 ELSE mean_rebounds END AS mean_rebounds, sd_rebounds,
       CASE WHEN mean_2pt_made < 0 THEN 0.0 WHEN mean_2pt_made > 3 THEN 3.0 ELSE mean_2pt_made END AS mean_2pt_made, sd_2pt_made,
       CASE WHEN mean_3pt_made < 0 THEN 0.0 WHEN mean_3pt_made > 3 THEN 3.0 ELSE mean_3pt_made END AS mean_3pt_made, sd_3pt_made,
       CASE WHEN mean_ft_made < 0 THEN 0.0 WHEN mean_ft_made > 3 THEN 3.0 ELSE mean_ft_made END AS mean_ft_made, sd_ft_made
FROM game_minute_profile
