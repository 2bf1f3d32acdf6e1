-- uses: explode_players, index_plays, shot_points, resolve_games
-- A team's points for and against per play with each player on court and off court, per season.
WITH on_rows AS (
  SELECT g.season, CASE WHEN x.side = 'Home' THEN g.home_team ELSE g.away_team END AS team, x.player,
         CASE WHEN x.side = 'Home' THEN s.shot_home ELSE s.shot_away END AS pf,
         CASE WHEN x.side = 'Home' THEN s.shot_away ELSE s.shot_home END AS pa
  FROM explode_players AS x
  JOIN shot_points AS s ON s.game_id = x.game_id AND s.event_no = x.event_no
  LEFT JOIN resolve_games AS g ON g.game_id = x.game_id
), on_agg AS (
  SELECT season, team, player, count(*) AS plays_on, sum(pf) AS for_on, sum(pa) AS against_on
  FROM on_rows GROUP BY season, team, player
), team_rows AS (
  SELECT g.season, g.home_team AS team, s.shot_home AS pf, s.shot_away AS pa
  FROM index_plays AS i JOIN shot_points AS s ON s.game_id = i.game_id AND s.event_no = i.event_no
  LEFT JOIN resolve_games AS g ON g.game_id = i.game_id
  UNION ALL
  SELECT g.season, g.away_team, s.shot_away, s.shot_home
  FROM index_plays AS i JOIN shot_points AS s ON s.game_id = i.game_id AND s.event_no = i.event_no
  LEFT JOIN resolve_games AS g ON g.game_id = i.game_id
), totals AS (
  SELECT season, team, count(*) AS plays_all, sum(pf) AS for_all, sum(pa) AS against_all
  FROM team_rows GROUP BY season, team
), both_sides AS (
  SELECT o.season, o.team, o.player, o.plays_on, o.for_on, o.against_on,
         t.plays_all - o.plays_on AS plays_off, t.for_all - o.for_on AS for_off,
         t.against_all - o.against_on AS against_off
  FROM on_agg AS o
  LEFT JOIN totals AS t ON t.season IS NOT DISTINCT FROM o.season AND t.team IS NOT DISTINCT FROM o.team
)
SELECT *, 100.0 * (for_on - against_on) / nullif(plays_on, 0) AS margin_on_per_100,
       100.0 * (for_off - against_off) / nullif(plays_off, 0) AS margin_off_per_100,
       100.0 * (for_on - against_on) / nullif(plays_on, 0)
         - 100.0 * (for_off - against_off) / nullif(plays_off, 0) AS on_off_diff
FROM both_sides
