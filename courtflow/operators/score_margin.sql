-- uses: running_score, shot_points
-- Lead of each side just before the event.
SELECT r.game_id, r.event_no,
       CAST((r.pts_home - s.shot_home) - (r.pts_away - s.shot_away) AS BIGINT) AS margin_before_home,
       CAST((r.pts_away - s.shot_away) - (r.pts_home - s.shot_home) AS BIGINT) AS margin_before_away
FROM running_score AS r JOIN shot_points AS s ON s.game_id = r.game_id AND s.event_no = r.event_no
