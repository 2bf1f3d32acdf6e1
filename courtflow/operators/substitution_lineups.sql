-- uses: clean_events, period_starters
-- Lineup before and after each substitution, in closed form: after the k-th
-- substitution a player is on court if their latest mention up to k brings
-- them in, or if they started the period and are not mentioned up to k.
WITH subs AS (
  SELECT game_id, period, team1 AS team,
         CASE WHEN team1 = home_team THEN 'Home' ELSE 'Away' END AS side,
         event_no, player1 AS p_out, player2 AS p_in
  FROM clean_events
  WHERE event_type = 8 AND (team1 = home_team OR team1 = away_team)
), mentions AS (
  SELECT game_id, period, team, event_no, p_out AS player, 0 AS state FROM subs WHERE p_out IS NOT NULL
  UNION ALL
  SELECT game_id, period, team, event_no, p_in, 1 FROM subs
  WHERE p_in IS NOT NULL AND p_in IS DISTINCT FROM p_out
), starters AS (
  SELECT DISTINCT game_id, period, team, player FROM period_starters WHERE player IS NOT NULL
), candidates AS (
  SELECT DISTINCT game_id, period, team, player FROM (
    SELECT game_id, period, team, player FROM mentions
    UNION ALL SELECT game_id, period, team, player FROM starters)
), state_at AS (
  SELECT s.game_id, s.event_no, c.player,
         (SELECT arg_max(m.state, m.event_no) FROM mentions AS m
          WHERE m.game_id = s.game_id AND m.period = s.period AND m.team = s.team
            AND m.player = c.player AND m.event_no <= s.event_no) AS last_state,
         EXISTS (SELECT 1 FROM starters AS t
                 WHERE t.game_id = s.game_id AND t.period = s.period AND t.team = s.team
                   AND t.player = c.player) AS is_starter
  FROM subs AS s JOIN candidates AS c ON c.game_id = s.game_id AND c.period = s.period AND c.team = s.team
), after AS (
  SELECT game_id, event_no,
         list_sort(coalesce(list(player) FILTER (WHERE last_state = 1 OR (last_state IS NULL AND is_starter)),
                            []::VARCHAR[])) AS lineup_after
  FROM state_at GROUP BY game_id, event_no
), start AS (
  SELECT game_id, period, team, list_sort(list(player)) AS lineup FROM starters GROUP BY game_id, period, team
), joined AS (
  SELECT s.*, coalesce(a.lineup_after, []::VARCHAR[]) AS lineup_after, st.lineup AS start_lineup
  FROM subs AS s
  LEFT JOIN after AS a ON a.game_id = s.game_id AND a.event_no = s.event_no
  LEFT JOIN start AS st ON st.game_id = s.game_id AND st.period = s.period AND st.team = s.team
)
SELECT game_id, event_no, period, team, side,
       coalesce(lag(lineup_after) OVER (PARTITION BY game_id, period, team ORDER BY event_no),
                start_lineup, []::VARCHAR[]) AS lineup_before,
       lineup_after
FROM joined
