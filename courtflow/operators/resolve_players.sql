-- The dictionary id of every name and team in the feed.
WITH seen AS (
  SELECT player1 AS player, team1 AS team FROM play_by_play
  UNION SELECT player2, team2 FROM play_by_play
  UNION SELECT player3, team3 FROM play_by_play
), s AS (
  SELECT player, team, nfc_normalize(lower(nfc_normalize(regexp_replace(trim(player, E' \t\n\r'), '\s+', ' ', 'g')))) AS name
  FROM seen WHERE player IS NOT NULL
), d AS (
  SELECT player_id, team, nfc_normalize(lower(nfc_normalize(regexp_replace(trim(player, E' \t\n\r'), '\s+', ' ', 'g')))) AS name
  FROM players
), c AS (
  SELECT s.player, s.team, count(d.player_id) AS candidates, max(d.player_id) AS any_id,
         count(d.player_id) FILTER (WHERE d.team = s.team) AS of_team,
         max(d.player_id) FILTER (WHERE d.team = s.team) AS team_id
  FROM s LEFT JOIN d ON d.name = s.name GROUP BY s.player, s.team
)
SELECT player, team, candidates,
       CASE WHEN candidates = 0 THEN 'none' WHEN candidates = 1 THEN 'name' WHEN of_team = 1 THEN 'team' ELSE 'ambiguous' END AS match,
       CASE WHEN candidates = 1 THEN any_id WHEN candidates > 1 AND of_team = 1 THEN team_id END AS player_id
FROM c
