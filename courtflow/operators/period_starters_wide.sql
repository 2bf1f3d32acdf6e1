-- uses: period_starters
-- Both sides' starters per game period as sorted arrays.
WITH w AS (
  SELECT game_id, period,
         list_sort(coalesce(list_distinct(list(player) FILTER (WHERE side = 'Home' AND player IS NOT NULL)),
                            []::VARCHAR[])) AS home_starters,
         list_sort(coalesce(list_distinct(list(player) FILTER (WHERE side = 'Away' AND player IS NOT NULL)),
                            []::VARCHAR[])) AS away_starters
  FROM period_starters GROUP BY game_id, period
)
SELECT game_id, period, home_starters, away_starters,
       CAST(len(home_starters) AS INTEGER) AS home_size, CAST(len(away_starters) AS INTEGER) AS away_size
FROM w
