-- uses: explode_players
-- Photo address for every player seen on court, matched by exact name.
WITH names AS (SELECT DISTINCT player AS name FROM explode_players)
SELECT n.name, p.player_id, p.photo_url
FROM names AS n LEFT JOIN players AS p ON p.player = n.name
