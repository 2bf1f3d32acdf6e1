-- uses: clean_events
-- 1 on events after which a substitution is allowed.
SELECT game_id, event_no,
       CASE WHEN (event_type = 5 AND coalesce(action_type NOT IN (1, 2), true))
              OR (event_type = 6 AND coalesce(action_type <> 16, true))
              OR (event_type = 11 AND coalesce(action_type <> 4, true))
              OR (event_type = 7 AND action_type = 5)
              OR (event_type = 4 AND action_type = 0
                  AND coalesce(home_text, away_text) IS NOT NULL
                  AND NOT contains(upper(coalesce(home_text, away_text)), 'OFF:'))
            THEN 1 ELSE 0 END AS can_sub
FROM clean_events
