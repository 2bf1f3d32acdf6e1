-- uses: index_plays, attach_lineups, focus_players
-- Which of the three focus players are among the ten on court, per play.
WITH f AS (
  SELECT max(player) FILTER (WHERE tag = 'P1') AS a, max(player) FILTER (WHERE tag = 'P2') AS b,
         max(player) FILTER (WHERE tag = 'P3') AS c
  FROM focus_players
), p AS (
  SELECT i.game_id, i.event_no,
         coalesce(list_contains(l.lineup_home, f.a) OR list_contains(l.lineup_away, f.a), false) AS pa,
         coalesce(list_contains(l.lineup_home, f.b) OR list_contains(l.lineup_away, f.b), false) AS pb,
         coalesce(list_contains(l.lineup_home, f.c) OR list_contains(l.lineup_away, f.c), false) AS pc
  FROM index_plays AS i
  JOIN attach_lineups AS l ON l.game_id = i.game_id AND l.event_no = i.event_no
  CROSS JOIN f
)
SELECT game_id, event_no,
       CASE WHEN pa AND pb AND pc THEN 'Big 3' WHEN pa AND pb THEN 'P1 + P2' WHEN pa AND pc THEN 'P1 + P3'
            WHEN pb AND pc THEN 'P2 + P3' WHEN pa THEN 'P1 only' WHEN pb THEN 'P2 only'
            WHEN pc THEN 'P3 only' ELSE 'None' END AS combination
FROM p
