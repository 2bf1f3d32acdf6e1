-- uses: clean_events, shot_points
-- Counted points and rebounds beside the totals that the feed prints.
WITH v AS (
  SELECT e.game_id, e.event_no, e.team1 AS team, e.player1 AS player, 'points' AS measure,
         CASE WHEN s.shot_home > 0 THEN s.shot_home ELSE s.shot_away END AS value,
         regexp_extract(CASE WHEN s.shot_home > 0 THEN e.home_text ELSE e.away_text END, '([0-9]+) PTS\)', 1) AS printed
  FROM clean_events AS e JOIN shot_points AS s ON s.game_id = e.game_id AND s.event_no = e.event_no
  WHERE s.shot_home > 0 OR s.shot_away > 0
  UNION ALL
  SELECT game_id, event_no, team1, player1, 'rebounds', 1,
         CAST(CAST(regexp_extract(t, 'Off:([0-9]+) Def:[0-9]+\)', 1) AS BIGINT)
              + CAST(regexp_extract(t, 'Off:[0-9]+ Def:([0-9]+)\)', 1) AS BIGINT) AS VARCHAR)
  FROM (SELECT *, CASE WHEN regexp_matches(home_text, 'REBOUND \(Off:[0-9]+ Def:[0-9]+\)') THEN home_text
                       WHEN regexp_matches(away_text, 'REBOUND \(Off:[0-9]+ Def:[0-9]+\)') THEN away_text END AS t
        FROM clean_events WHERE event_type = 4)
  WHERE t IS NOT NULL
), c AS (
  SELECT v.*, TRY_CAST(printed AS BIGINT) AS total,
         sum(value) OVER (PARTITION BY game_id, team, player, measure ORDER BY event_no) AS so_far
  FROM v WHERE player IS NOT NULL
)
SELECT game_id, team, player, measure, CAST(sum(value) AS BIGINT) AS counted, max(total) AS printed,
       min(event_no) FILTER (WHERE total <> so_far) AS first_gap
FROM c GROUP BY game_id, team, player, measure
