-- uses: player_play_rows, clean_events
-- Made shots per stint minute beside the usual rate of shots of that distance.
WITH s AS (
  SELECT p.player, p.minute_cat, CAST(p.event_type = 1 AS INTEGER) AS made,
         CASE WHEN regexp_matches(e.home_text, '[0-9]+'' ') THEN e.home_text
              WHEN regexp_matches(e.away_text, '[0-9]+'' ') THEN e.away_text END AS description
  FROM player_play_rows AS p
  JOIN clean_events AS e ON e.game_id = p.game_id AND e.event_no = p.event_no
  WHERE p.player = p.player1 AND p.event_type IN (1, 2)
), c AS (
  SELECT s.*, CAST(regexp_extract(description, '([0-9]+)'' ', 1) AS BIGINT) AS distance, contains(description, '3PT') AS three
  FROM s
), r AS (SELECT c.*, avg(made) OVER (PARTITION BY distance, three) AS usual FROM c)
SELECT player, minute_cat, count(*) AS attempts, CAST(sum(made) AS BIGINT) AS made,
       avg(made) AS made_rate, avg(usual) AS expected_rate
FROM r GROUP BY player, minute_cat
