-- uses: resolve_games
-- Games of season 2020 in which team QRV plays on either side.
SELECT game_id, season, home_team, away_team
FROM resolve_games
WHERE season IN (2020) AND (home_team IN ('QRV') OR away_team IN ('QRV'))
