-- uses: clean_events
-- Points per side from that side's description.
SELECT game_id, event_no,
       CASE WHEN home_text IS NULL THEN 0
            WHEN event_type = 3 AND NOT contains(home_text, 'MISS') THEN 1
            WHEN event_type = 1 AND contains(home_text, '3PT') THEN 3
            WHEN event_type = 1 THEN 2 ELSE 0 END AS shot_home,
       CASE WHEN away_text IS NULL THEN 0
            WHEN event_type = 3 AND NOT contains(away_text, 'MISS') THEN 1
            WHEN event_type = 1 AND contains(away_text, '3PT') THEN 3
            WHEN event_type = 1 THEN 2 ELSE 0 END AS shot_away
FROM clean_events
