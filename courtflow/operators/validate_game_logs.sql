-- Games whose log rows are incomplete or inconsistent, one row per issue.
WITH d AS (
  SELECT DISTINCT game_id, team, opponent, location FROM game_logs
), g AS (
  SELECT game_id, count(DISTINCT team) AS teams, min(team) AS t1, max(team) AS t2,
         count(DISTINCT team) FILTER (WHERE location = 'H') AS home_teams,
         count(DISTINCT team) FILTER (WHERE location = 'A') AS away_teams
  FROM d GROUP BY game_id
), bad_pair AS (
  SELECT DISTINCT d.game_id FROM d JOIN g ON g.game_id = d.game_id
  WHERE g.teams = 2
    AND d.opponent IS DISTINCT FROM (CASE WHEN d.team = g.t1 THEN g.t2 ELSE g.t1 END)
), s AS (
  SELECT game_id, count(DISTINCT season) AS seasons FROM game_logs GROUP BY game_id
)
SELECT game_id, 'one_side' AS issue FROM g WHERE teams = 1
UNION ALL SELECT game_id, 'two_home' FROM g WHERE home_teams > 1
UNION ALL SELECT game_id, 'two_away' FROM g WHERE away_teams > 1
UNION ALL SELECT game_id, 'mismatch' FROM bad_pair
UNION ALL SELECT game_id, 'many_teams' FROM g WHERE teams > 2
UNION ALL SELECT game_id, 'season_conflict' FROM s WHERE seasons > 1
