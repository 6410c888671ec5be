SELECT partition_id, record_offset, window_start_ms, reading, kept_max,
       kept_max IS NULL OR kept_max < reading AS would_raise
FROM topic_readings
LEFT JOIN (SELECT window_start_ms, max(reading) AS kept_max FROM retained_readings GROUP BY ALL)
    USING (window_start_ms)
WHERE clock_ms >= window_start_ms + 5000000 + 86400000
