-- uses: clean_events
-- Each player's first substitution role per game, period and team.
WITH c AS (
  SELECT game_id, period, event_no, team1 AS team,
         CASE WHEN team1 = home_team THEN 'Home' ELSE 'Away' END AS side,
         0 AS pos, player1 AS player, 'Out' AS role
  FROM clean_events WHERE event_type = 8
  UNION ALL
  SELECT game_id, period, event_no, team1 AS team,
         CASE WHEN team1 = home_team THEN 'Home' ELSE 'Away' END AS side,
         1 AS pos, player2 AS player, 'In' AS role
  FROM clean_events WHERE event_type = 8
)
SELECT game_id, period, team, side, player, role, event_no
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, period, team, player ORDER BY event_no, pos) AS rn
      FROM c)
WHERE rn = 1
