SELECT sensor_key, window_start_ms, max(reading) AS max_reading,
       arg_max(payload_text, (reading, arrival_no)) AS max_text,
       count(*) FILTER (clock_ms >= window_start_ms + 5000000) AS late_readings
FROM sensor_readings
WHERE clock_ms IS NULL OR clock_ms < window_start_ms + 5000000 + 86400000
GROUP BY ALL
