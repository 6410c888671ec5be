SELECT zone_id, window_start_ms, max(reading) AS max_reading, max(reading) > limit_c AS over_limit
FROM zoned_readings
GROUP BY zone_id, window_start_ms, limit_c
