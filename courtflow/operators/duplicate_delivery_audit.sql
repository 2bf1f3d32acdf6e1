-- Per game: delivered rows, verbatim repeats, re-sent raw numbers and kept raw numbers.
WITH d AS (SELECT DISTINCT * FROM play_by_play)
SELECT r.game_id, r.rows, r.rows - d.n AS exact_repeats, r.seqs - r.kept AS resent, r.kept
FROM (SELECT game_id, count(*) AS rows, count(DISTINCT ingest_seq) AS seqs,
             count(DISTINCT raw_event_no) AS kept
      FROM play_by_play GROUP BY game_id) AS r
JOIN (SELECT game_id, count(*) AS n FROM d GROUP BY game_id) AS d ON d.game_id = r.game_id
