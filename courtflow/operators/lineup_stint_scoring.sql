-- uses: lineup_stints, attach_lineups, shot_points, game_clock
-- Points for and against each ten-player run.
SELECT l.game_id, l.lineup_stint,
       arg_min(a.lineup_home, l.play_order) AS lineup_home,
       arg_min(a.lineup_away, l.play_order) AS lineup_away,
       count(*) AS plays, min(g.game_secs) AS first_secs, max(g.game_secs) AS last_secs,
       CAST(sum(s.shot_home) AS BIGINT) AS home_points, CAST(sum(s.shot_away) AS BIGINT) AS away_points
FROM lineup_stints AS l
JOIN attach_lineups AS a ON a.game_id = l.game_id AND a.event_no = l.event_no
JOIN shot_points AS s ON s.game_id = l.game_id AND s.event_no = l.event_no
JOIN game_clock AS g ON g.game_id = l.game_id AND g.event_no = l.event_no
GROUP BY l.game_id, l.lineup_stint
