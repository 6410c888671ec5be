SELECT window_start_ms, max(reading) AS max_reading
FROM queue_readings
GROUP BY window_start_ms
QUALIFY window_start_ms < max(window_start_ms) OVER ()
