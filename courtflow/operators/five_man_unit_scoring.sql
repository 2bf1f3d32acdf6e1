-- uses: lineup_stint_scoring, resolve_games
-- Points for and against per team and five-player unit, each ten-player run counted for both fives;
-- sides with more or fewer than five known players only count as plays left out.
WITH sides AS (
  SELECT r.game_id, g.home_team AS team, r.lineup_home AS unit, r.plays,
         r.home_points AS points_for, r.away_points AS points_against
  FROM lineup_stint_scoring AS r LEFT JOIN resolve_games AS g ON g.game_id = r.game_id
  UNION ALL
  SELECT r.game_id, g.away_team, r.lineup_away, r.plays, r.away_points, r.home_points
  FROM lineup_stint_scoring AS r LEFT JOIN resolve_games AS g ON g.game_id = r.game_id
)
SELECT s.team, unit, count(DISTINCT game_id) AS games, count(*) AS runs, sum(plays) AS plays,
       sum(points_for) AS points_for, sum(points_against) AS points_against,
       100.0 * (sum(points_for) - sum(points_against)) / nullif(sum(plays), 0) AS margin_per_100,
       any_value(o.left_out) AS team_plays_without_unit
FROM sides AS s
JOIN (SELECT team, coalesce(sum(plays) FILTER (coalesce(len(unit), 0) <> 5), 0) AS left_out
      FROM sides GROUP BY team) AS o ON o.team IS NOT DISTINCT FROM s.team
WHERE len(unit) = 5
GROUP BY s.team, unit
