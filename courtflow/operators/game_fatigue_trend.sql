-- uses: clamp_values
-- Trend by active minute of the game, with inputs and fit moved into [0, 3].
WITH prof AS (
  SELECT * FROM clamp_values
), pts AS (
  SELECT * FROM (
    SELECT player, 'rebounds' AS measure, CAST(total_minutes_game AS DOUBLE) AS x, mean_rebounds AS y FROM prof
    UNION ALL SELECT player, '2pt_made', CAST(total_minutes_game AS DOUBLE), mean_2pt_made FROM prof
    UNION ALL SELECT player, '3pt_made', CAST(total_minutes_game AS DOUBLE), mean_3pt_made FROM prof
    UNION ALL SELECT player, 'ft_made', CAST(total_minutes_game AS DOUBLE), mean_ft_made FROM prof
  ) WHERE y IS NOT NULL
), grp AS (
  SELECT player, measure, count(*) AS n, min(x) AS lo, max(x) AS hi FROM pts GROUP BY player, measure
), grid AS (
  SELECT grp.*, i AS grid_index,
         CASE WHEN hi > lo THEN lo + (hi - lo) * (i - 1) / 79.0 ELSE lo END AS x0,
         CAST(floor(n * 0.75) AS INTEGER) AS q
  FROM grp, range(1, 81) AS t(i) WHERE hi > lo OR i = 1
), pairs AS (
  SELECT g.player, g.measure, g.grid_index, g.x0, g.q, p.x, p.y, abs(p.x - g.x0) AS dist,
         row_number() OVER (PARTITION BY g.player, g.measure, g.grid_index ORDER BY abs(p.x - g.x0), p.x) AS rk
  FROM grid AS g JOIN pts AS p USING (player, measure)
), rad AS (
  SELECT *, max(CASE WHEN rk = q THEN dist END) OVER (PARTITION BY player, measure, grid_index) AS radius FROM pairs
), wt AS (
  SELECT *, CASE WHEN radius > 0 AND dist < radius THEN pow(1 - pow(dist / radius, 3), 3) ELSE 0.0 END AS w,
         x - x0 AS u
  FROM rad
), mom AS (
  SELECT player, measure, grid_index, x0, q, radius,
         sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3,
         sum(w * u * u * u * u) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2,
         count(DISTINCT CASE WHEN w > 0 THEN x END) AS support
  FROM wt GROUP BY player, measure, grid_index, x0, q, radius
), solved AS (
  SELECT *, s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS d,
            t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS da
  FROM mom
)
SELECT player, measure, CAST(grid_index AS INTEGER) AS grid_index, x0 AS x,
       CASE WHEN (CASE WHEN q >= 3 AND radius > 0 AND support >= 3 AND d <> 0 THEN da / d END) < 0 THEN 0.0 WHEN (CASE WHEN q >= 3 AND radius > 0 AND support >= 3 AND d <> 0 THEN da / d END) > 3 THEN 3.0 ELSE (CASE WHEN q >= 3 AND radius > 0 AND support >= 3 AND d <> 0 THEN da / d END) END AS fitted
FROM solved
