-- uses: index_plays, clean_events
-- The three most frequent actors of team QRV, ties by name, tagged P1..P3.
WITH counts AS (
  SELECT c.player1 AS player, count(*) AS plays
  FROM index_plays AS i JOIN clean_events AS c ON c.game_id = i.game_id AND c.event_no = i.event_no
  WHERE c.team1 = 'QRV' GROUP BY c.player1
), top AS (SELECT * FROM counts ORDER BY plays DESC, player LIMIT 3)
SELECT player, 'P' || CAST(row_number() OVER (ORDER BY plays DESC, player) AS VARCHAR) AS tag FROM top
