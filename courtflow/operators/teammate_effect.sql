-- uses: explode_players, clean_events, classify_plays
-- Own points per 100 plays with and without each teammate, by pairing the
-- players of every single play.
WITH on_court AS (
  SELECT DISTINCT p.game_id, p.event_no, p.player, e.player1,
         CASE WHEN p.side = 'Home' THEN e.home_team ELSE e.away_team END AS team,
         CASE WHEN e.player1 = p.player THEN 2 * coalesce(c.is_2pt_made, 0) + 3 * coalesce(c.is_3pt_made, 0)
              + coalesce(c.is_ft_made, 0) ELSE 0 END AS points
  FROM explode_players AS p
  JOIN clean_events AS e ON e.game_id = p.game_id AND e.event_no = p.event_no
  JOIN classify_plays AS c ON c.game_id = p.game_id AND c.event_no = p.event_no
  WHERE e.home_team IS NOT NULL
), together AS (
  SELECT a.game_id, a.team, a.player, b.player AS teammate, count(*) AS plays, sum(a.points) AS points
  FROM on_court AS a
  JOIN on_court AS b ON b.game_id = a.game_id AND b.event_no = a.event_no AND b.team = a.team AND b.player <> a.player
  GROUP BY ALL
), present AS (
  SELECT game_id, team, player, count(*) AS plays, sum(points) AS points FROM on_court GROUP BY ALL
), shared AS (
  SELECT DISTINCT team, player, teammate FROM together
), games AS (
  SELECT s.team, s.player, s.teammate, p.plays AS all_plays, p.points AS all_points,
         coalesce(t.plays, 0) AS plays, coalesce(t.points, 0) AS points
  FROM shared AS s
  JOIN present AS p ON p.team = s.team AND p.player = s.player
  JOIN present AS q ON q.team = s.team AND q.player = s.teammate AND q.game_id = p.game_id
  LEFT JOIN together AS t ON t.game_id = p.game_id AND t.team = s.team AND t.player = s.player AND t.teammate = s.teammate
)
SELECT team, player, teammate,
       CAST(sum(plays) AS BIGINT) AS plays_with, CAST(sum(points) AS BIGINT) AS points_with,
       CAST(sum(all_plays - plays) AS BIGINT) AS plays_without,
       CAST(sum(all_points - points) AS BIGINT) AS points_without,
       100 * (sum(points) / sum(plays) - sum(all_points - points) / nullif(sum(all_plays - plays), 0)) AS change_per_100
FROM games GROUP BY team, player, teammate
