-- uses: attach_lineups
-- Per game, the period and both lineups at its last clean event.
SELECT game_id, arg_max(period, event_no) AS period, arg_max(lineup_home, event_no) AS lineup_home,
       arg_max(lineup_away, event_no) AS lineup_away
FROM attach_lineups
GROUP BY game_id
