-- uses: player_play_rows, index_plays, game_clock, resolve_games
-- The stored player-play layout: one row per play and on-court player with the game's season.
SELECT g.season, r.game_id, r.event_no, i.play_no, r.side, r.player, r.player1, r.event_type,
       c.game_secs, r.stint, r.minute_cat, r.score_change, r.is_2pt_made, r.is_3pt_made,
       r.is_ft_made, r.is_rebound
FROM player_play_rows AS r
JOIN index_plays AS i ON i.game_id = r.game_id AND i.event_no = r.event_no
JOIN game_clock AS c ON c.game_id = r.game_id AND c.event_no = r.event_no
LEFT JOIN resolve_games AS g ON g.game_id = r.game_id
