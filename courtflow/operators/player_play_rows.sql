-- uses: player_stints, minute_buckets, classify_plays, clean_events
-- Player-play rows with stint, stint minute, actor and shot flags.
SELECT s.game_id, s.event_no, s.side, s.player, s.stint, m.minute_cat, e.player1, e.event_type,
       e.home_team, e.away_team, c.score_change, c.is_2pt_made, c.is_3pt_made, c.is_ft_made, c.is_rebound
FROM player_stints AS s
JOIN minute_buckets AS m
  ON m.game_id = s.game_id AND m.event_no = s.event_no AND m.side = s.side AND m.player = s.player
JOIN classify_plays AS c ON c.game_id = s.game_id AND c.event_no = s.event_no
JOIN clean_events AS e ON e.game_id = s.game_id AND e.event_no = s.event_no
