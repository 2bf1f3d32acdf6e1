-- uses: stint_minute_profile, game_minute_profile, on_court_stint_profile, on_court_game_profile
-- All four fatigue profiles in one table.
SELECT 'actor' AS scope, 'stint' AS profile, player, stint, CAST(minute_cat AS BIGINT) AS minute,
       COLUMNS('^(n|mean_.*|sd_.*)$') FROM stint_minute_profile
UNION ALL
SELECT 'actor', 'game', player, NULL, total_minutes_game,
       COLUMNS('^(n|mean_.*|sd_.*)$') FROM game_minute_profile
UNION ALL
SELECT 'on_court', 'stint', player, stint, CAST(minute_cat AS BIGINT),
       COLUMNS('^(n|mean_.*|sd_.*)$') FROM on_court_stint_profile
UNION ALL
SELECT 'on_court', 'game', player, NULL, total_minutes_game,
       COLUMNS('^(n|mean_.*|sd_.*)$') FROM on_court_game_profile
