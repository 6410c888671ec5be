SELECT short_window_ms AS window_start_ms, max(reading) AS max_reading, count(*) AS readings
FROM topic_readings
WHERE (clock_ms IS NULL OR clock_ms < short_window_ms + 5000 + 600000)
  AND short_window_ms + 5000 + 600000 <= (SELECT max(record_ms) FROM topic_readings)
GROUP BY short_window_ms
