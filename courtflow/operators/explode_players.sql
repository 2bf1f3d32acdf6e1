-- uses: index_plays, attach_lineups
-- One row per play and on-court player.
SELECT i.game_id, i.event_no, i.play_no, 'Home' AS side, unnest(a.lineup_home) AS player
FROM index_plays AS i JOIN attach_lineups AS a ON a.game_id = i.game_id AND a.event_no = i.event_no
UNION ALL
SELECT i.game_id, i.event_no, i.play_no, 'Away' AS side, unnest(a.lineup_away) AS player
FROM index_plays AS i JOIN attach_lineups AS a ON a.game_id = i.game_id AND a.event_no = i.event_no
