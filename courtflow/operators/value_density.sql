-- uses: combination_scoring_trimmed
-- Violin densities of minute points per player and focus combination on 512 grid points.
WITH v AS (
  SELECT player, combination, CAST(total_pts_scored AS DOUBLE) AS v FROM combination_scoring_trimmed
), s AS (
  SELECT player, combination, count(*) AS n, stddev_samp(v) AS sd,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
         min(v) AS lo, max(v) AS hi, abs(min(v)) AS a
  FROM v GROUP BY player, combination HAVING count(*) >= 2
), h AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                        WHEN sd > 0 THEN sd WHEN a > 0 THEN a ELSE 1.0 END) * pow(n, -0.2) AS h
  FROM s
), g AS (
  SELECT h.*, i AS grid_index, lo + (hi - lo) * (i - 1) / 511.0 AS x
  FROM h, range(1, 513) AS t(i)
), d AS (
  SELECT g.player, g.combination, g.grid_index, g.x,
         sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
  FROM g JOIN v ON v.player = g.player AND v.combination = g.combination
  GROUP BY g.player, g.combination, g.grid_index, g.x, g.n, g.h
)
SELECT player, combination, CAST(grid_index AS INTEGER) AS grid_index, x, density,
       density / max(density) OVER (PARTITION BY player) AS width
FROM d
