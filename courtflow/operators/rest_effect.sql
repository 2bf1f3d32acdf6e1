-- uses: player_minutes_played, player_game_totals
-- Playing time, scoring and shooting by days of rest.
WITH l AS (
  SELECT game_id, arg_min(season, ingest_seq) AS season, arg_min(game_date, ingest_seq) AS game_date,
         arg_min(CASE WHEN location = 'H' THEN team ELSE opponent END, ingest_seq) AS home_team,
         arg_min(CASE WHEN location = 'A' THEN team ELSE opponent END, ingest_seq) AS away_team
  FROM game_logs GROUP BY game_id
), m AS (
  SELECT game_id, player, min(side) AS side, sum(stint_secs) AS stint_secs
  FROM player_minutes_played GROUP BY ALL HAVING count(*) = 1
), g AS (
  SELECT l.season, CASE WHEN m.side = 'Home' THEN l.home_team ELSE l.away_team END AS team, m.player, l.game_date, m.stint_secs,
         coalesce(t.points, 0) AS points, coalesce(t.attempts_2pt + t.attempts_3pt, 0) AS attempts,
         coalesce(t.made_2pt + t.made_3pt, 0) AS made
  FROM m JOIN l ON l.game_id = m.game_id
  LEFT JOIN player_game_totals AS t ON t.game_id = m.game_id AND t.player = m.player
), r AS (
  SELECT g.*, least(3, date_diff('day', (SELECT max(o.game_date) FROM g AS o WHERE o.season = g.season AND o.team = g.team
                                          AND o.player = g.player AND o.game_date < g.game_date), g.game_date) - 1) AS rest
  FROM g
), s AS (
  SELECT team, player, CASE WHEN EXISTS (SELECT 1 FROM g AS o WHERE o.season = r.season AND o.team = r.team
           AND o.player = r.player AND o.game_date < r.game_date) THEN CAST(rest AS INTEGER) END AS rest_days,
         count(*) AS games, sum(stint_secs) AS stint_secs, sum(points) AS points, sum(attempts) AS attempts, sum(made) AS made
  FROM r GROUP BY ALL
), w AS (
  SELECT s.*, 2160 * points / nullif(stint_secs, 0) AS points_per_36,
         2160 * sum(points) OVER (PARTITION BY team, player) / nullif(sum(stint_secs) OVER (PARTITION BY team, player), 0) AS overall
  FROM s
)
SELECT team, player, rest_days, games, CAST(stint_secs AS BIGINT) AS stint_secs, CAST(points AS BIGINT) AS points,
       CAST(attempts AS BIGINT) AS attempts, CAST(made AS BIGINT) AS made, points_per_36, points_per_36 - overall AS change_per_36
FROM w
