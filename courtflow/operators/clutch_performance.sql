-- uses: explode_players, clean_events, classify_plays, shot_points, score_margin
-- Scoring, shooting and margin of each player late in close games and otherwise.
WITH r AS (
  SELECT CASE WHEN p.side = 'Home' THEN e.home_team ELSE e.away_team END AS team, p.player,
         e.period >= 4 AND 60 * e.minutes_left + e.seconds_left <= 300 AND m.margin_before_home BETWEEN -5 AND 5 AS clutch,
         coalesce(e.player1 = p.player, false) AS own, e.event_type,
         2 * coalesce(c.is_2pt_made, 0) + 3 * coalesce(c.is_3pt_made, 0) + coalesce(c.is_ft_made, 0) AS scored,
         (s.shot_home - s.shot_away) * CASE WHEN p.side = 'Home' THEN 1 ELSE -1 END AS lead
  FROM explode_players AS p
  JOIN clean_events AS e ON e.game_id = p.game_id AND e.event_no = p.event_no
  JOIN classify_plays AS c ON c.game_id = p.game_id AND c.event_no = p.event_no
  JOIN shot_points AS s ON s.game_id = p.game_id AND s.event_no = p.event_no
  JOIN score_margin AS m ON m.game_id = p.game_id AND m.event_no = p.event_no
), a AS (
  SELECT team, player, clutch, count(*) AS plays, coalesce(sum(scored) FILTER (WHERE own), 0) AS points,
         count(*) FILTER (WHERE own AND event_type IN (1, 2)) AS attempts,
         count(*) FILTER (WHERE own AND event_type = 1) AS made, sum(lead) AS margin
  FROM r WHERE team IS NOT NULL GROUP BY ALL
)
SELECT team, player, clutch, plays, CAST(points AS BIGINT) AS points, attempts, made, CAST(margin AS BIGINT) AS margin,
       100 * points / plays AS points_per_100, made / nullif(attempts, 0) AS made_rate, 100 * margin / plays AS margin_per_100
FROM a
