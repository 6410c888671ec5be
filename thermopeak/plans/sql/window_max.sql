SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, max(reading) AS max_reading
FROM queue_readings
GROUP BY ALL
