SELECT window_start_ms, max(reading) AS max_reading, count(*) AS readings
FROM queue_readings
GROUP BY ALL
