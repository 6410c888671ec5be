SELECT 'max' AS address, window_start_ms, max(reading) AS max_reading
FROM queue_readings
GROUP BY window_start_ms
