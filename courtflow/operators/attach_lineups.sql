-- uses: clean_events, period_starters_wide, substitution_lineups
-- Both sides' five on every event: starters on the period's first event,
-- the lineup after each of the side's substitutions, filled forward; unknown
-- is empty.
WITH e AS (
  SELECT game_id, event_no, period,
         event_no = min(event_no) OVER (PARTITION BY game_id, period) AS is_first
  FROM clean_events
), v AS (
  SELECT e.*,
         CASE WHEN e.is_first AND len(w.home_starters) > 0 THEN w.home_starters
              WHEN s.side = 'Home' THEN s.lineup_after END AS hv,
         CASE WHEN e.is_first AND len(w.away_starters) > 0 THEN w.away_starters
              WHEN s.side = 'Away' THEN s.lineup_after END AS av
  FROM e
  LEFT JOIN period_starters_wide AS w ON w.game_id = e.game_id AND w.period = e.period
  LEFT JOIN substitution_lineups AS s ON s.game_id = e.game_id AND s.event_no = e.event_no
)
SELECT game_id, event_no, period,
       coalesce(last_value(hv IGNORE NULLS) OVER back, []::VARCHAR[]) AS lineup_home,
       coalesce(last_value(av IGNORE NULLS) OVER back, []::VARCHAR[]) AS lineup_away
FROM v
WINDOW back AS (PARTITION BY game_id, period ORDER BY event_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
