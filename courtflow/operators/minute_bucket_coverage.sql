-- uses: minute_buckets
-- Player-plays, players and games per stint minute, NULL included.
SELECT minute_cat, count(*) AS rows, count(DISTINCT player) AS players, count(DISTINCT game_id) AS games
FROM minute_buckets GROUP BY minute_cat
