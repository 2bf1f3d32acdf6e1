-- uses: on_court_minute_box_score
-- Stint-minute profile of everything happening while the player is on court.

SELECT player, stint, minute_cat, count(*) AS n,
       avg(CAST(total_rebounds AS DOUBLE)) AS mean_rebounds, stddev_samp(total_rebounds) AS sd_rebounds,
       avg(CAST(total_2pt_made AS DOUBLE)) AS mean_2pt_made, stddev_samp(total_2pt_made) AS sd_2pt_made,
       avg(CAST(total_3pt_made AS DOUBLE)) AS mean_3pt_made, stddev_samp(total_3pt_made) AS sd_3pt_made,
       avg(CAST(total_ft_made AS DOUBLE)) AS mean_ft_made, stddev_samp(total_ft_made) AS sd_ft_made
FROM on_court_minute_box_score
GROUP BY player, stint, minute_cat
HAVING count(*) >= 9
