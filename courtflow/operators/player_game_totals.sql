-- uses: minute_box_score
-- A player's own made shots, attempts, rebounds and points per game.
SELECT player, game_id,
       CAST(sum(total_rebounds) AS BIGINT) AS rebounds,
       CAST(sum(total_2pt_made) AS BIGINT) AS made_2pt, CAST(sum(total_2pt_attempt) AS BIGINT) AS attempts_2pt,
       CAST(sum(total_3pt_made) AS BIGINT) AS made_3pt, CAST(sum(total_3pt_attempt) AS BIGINT) AS attempts_3pt,
       CAST(sum(total_ft_made) AS BIGINT) AS made_ft, CAST(sum(total_ft_attempt) AS BIGINT) AS attempts_ft,
       CAST(2 * sum(total_2pt_made) + 3 * sum(total_3pt_made) + sum(total_ft_made) AS BIGINT) AS points
FROM minute_box_score GROUP BY player, game_id
