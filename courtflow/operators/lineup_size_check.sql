-- uses: attach_lineups
-- Events whose lineup does not hold exactly five on a side.
SELECT game_id, event_no, period,
       CAST(len(lineup_home) AS INTEGER) AS home_size, CAST(len(lineup_away) AS INTEGER) AS away_size
FROM attach_lineups
WHERE len(lineup_home) <> 5 OR len(lineup_away) <> 5
