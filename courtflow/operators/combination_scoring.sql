-- uses: player_play_rows, label_combinations, focus_players
-- Points a focus player scores per game, combination of focus teammates and stint minute.
SELECT r.player, r.game_id, l.combination, r.minute_cat,
       CAST(coalesce(sum(r.is_2pt_made), 0) AS BIGINT) AS total_2pt_made,
       CAST(coalesce(sum(r.is_3pt_made), 0) AS BIGINT) AS total_3pt_made,
       CAST(coalesce(sum(r.is_ft_made), 0) AS BIGINT) AS total_ft_made,
       CAST(2 * coalesce(sum(r.is_2pt_made), 0) + 3 * coalesce(sum(r.is_3pt_made), 0)
            + coalesce(sum(r.is_ft_made), 0) AS BIGINT) AS total_pts_scored
FROM player_play_rows AS r
JOIN label_combinations AS l ON l.game_id = r.game_id AND l.event_no = r.event_no
WHERE r.player = r.player1 AND r.player IN (SELECT player FROM focus_players)
GROUP BY r.player, r.game_id, l.combination, r.minute_cat

