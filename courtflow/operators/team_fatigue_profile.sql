-- uses: minute_box_score, games_for_teams, player_play_rows
-- Stint-minute profiles over the games of team QRV in season 2020, for players seen on QRV's side.
-- Every step before the profile works within one game, so building the chain on the selected
-- games only equals keeping the selected games' box-score rows.
WITH box AS (
  SELECT * FROM minute_box_score WHERE game_id IN (SELECT game_id FROM games_for_teams)
), team_players AS (
  SELECT DISTINCT r.player
  FROM player_play_rows AS r JOIN games_for_teams AS g ON g.game_id = r.game_id
  WHERE (r.side = 'Home' AND r.home_team IN ('QRV')) OR (r.side = 'Away' AND r.away_team IN ('QRV'))
)
SELECT player, stint, minute_cat, count(*) AS n,
       avg(CAST(total_rebounds AS DOUBLE)) AS mean_rebounds, stddev_samp(total_rebounds) AS sd_rebounds,
       avg(CAST(total_2pt_made AS DOUBLE)) AS mean_2pt_made, stddev_samp(total_2pt_made) AS sd_2pt_made,
       avg(CAST(total_3pt_made AS DOUBLE)) AS mean_3pt_made, stddev_samp(total_3pt_made) AS sd_3pt_made,
       avg(CAST(total_ft_made AS DOUBLE)) AS mean_ft_made, stddev_samp(total_ft_made) AS sd_ft_made
FROM box
WHERE player IN (SELECT player FROM team_players)
GROUP BY player, stint, minute_cat
HAVING count(*) >= 9
