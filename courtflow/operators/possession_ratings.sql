-- uses: clean_events, game_final_score, resolve_games
-- Points per 100 possessions for and against each team and season.
WITH b AS (
  SELECT e.game_id, e.period, e.event_no, e.team1
  FROM clean_events AS e
  WHERE e.home_team <> e.away_team AND (e.team1 = e.home_team OR e.team1 = e.away_team)
    AND (e.event_type IN (1, 2, 4, 5) OR (e.event_type = 3 AND e.action_type IS DISTINCT FROM 16))
), r AS (
  SELECT game_id, team1, lag(team1) OVER (PARTITION BY game_id, period ORDER BY event_no) IS DISTINCT FROM team1 AS starts FROM b
), p AS (SELECT game_id, team1 AS team, count(*) FILTER (WHERE starts) AS n FROM r GROUP BY ALL
), g AS (
  SELECT f.game_id, s.season, f.home_team, f.away_team, f.home_points, f.away_points
  FROM game_final_score AS f JOIN resolve_games AS s ON s.game_id = f.game_id WHERE f.home_team <> f.away_team
), t AS (
  SELECT game_id, season, home_team AS team, away_team AS opponent, home_points AS points, away_points AS allowed FROM g
  UNION ALL SELECT game_id, season, away_team, home_team, away_points, home_points FROM g
)
SELECT t.season, t.team, count(*) AS games, CAST(sum(coalesce(a.n, 0)) AS BIGINT) AS possessions,
       CAST(sum(t.points) AS BIGINT) AS points, CAST(sum(coalesce(o.n, 0)) AS BIGINT) AS opponent_possessions,
       CAST(sum(t.allowed) AS BIGINT) AS opponent_points,
       100 * sum(t.points) / nullif(sum(coalesce(a.n, 0)), 0) AS offence,
       100 * sum(t.allowed) / nullif(sum(coalesce(o.n, 0)), 0) AS defence
FROM t LEFT JOIN p AS a ON a.game_id = t.game_id AND a.team = t.team
LEFT JOIN p AS o ON o.game_id = t.game_id AND o.team = t.opponent
GROUP BY t.season, t.team
