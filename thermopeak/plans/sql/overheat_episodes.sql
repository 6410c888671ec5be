SELECT publisher_id, min(window_start_ms) AS start_ms, max(window_start_ms) + 5000 AS end_ms,
       zone_id, max(reading) AS peak_reading
FROM (
    SELECT *,
           window_start_ms
               - 5000 * dense_rank() OVER (PARTITION BY publisher_id ORDER BY window_start_ms) AS episode
    FROM zoned_readings
    WHERE reading > limit_c
)
GROUP BY publisher_id, zone_id, episode
