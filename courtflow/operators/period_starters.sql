-- uses: clean_events, first_substitutions
-- Players on court when a period begins: first substituted off, or named
-- in a non-substitution event of the period and never substituted.
WITH keep AS (
  SELECT * FROM clean_events
  WHERE event_type <> 8 AND NOT (event_type = 6 AND coalesce(action_type IN (10, 11, 16, 18, 25), false))
), named AS (
  SELECT game_id, period, home_team, player1 AS player, team1 AS team FROM keep
  UNION ALL SELECT game_id, period, home_team, player2, team2 FROM keep
  UNION ALL SELECT game_id, period, home_team, player3, team3 FROM keep
), unsubstituted AS (
  SELECT n.* FROM named AS n
  WHERE n.player IS NOT NULL AND n.team IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM first_substitutions AS f
                    WHERE f.game_id = n.game_id AND f.period = n.period
                      AND f.team = n.team AND f.player = n.player)
)
SELECT DISTINCT game_id, period, team, side, player FROM (
  SELECT game_id, period, team, side, player FROM first_substitutions WHERE role = 'Out'
  UNION ALL
  SELECT game_id, period, team, CASE WHEN team = home_team THEN 'Home' ELSE 'Away' END, player
  FROM unsubstituted)
