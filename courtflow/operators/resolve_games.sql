-- One row per game from its earliest landed log row.
SELECT game_id, season,
       CASE WHEN location = 'H' THEN team ELSE opponent END AS home_team,
       CASE WHEN location = 'A' THEN team ELSE opponent END AS away_team
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingest_seq) AS rn FROM game_logs)
WHERE rn = 1
