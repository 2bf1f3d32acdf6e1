-- Per game: delivered rows, timed rows, rows later than five minutes and the largest delay.
SELECT game_id, count(*) AS rows, count(event_ts) AS timed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 300000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_secs
FROM play_by_play
GROUP BY game_id
