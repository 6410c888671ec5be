SELECT publisher_id, minute_start_ms AS window_start_ms, count(*) AS readings,
       first(reading ORDER BY arrived_at, message_id) AS first_reading,
       last(reading ORDER BY arrived_at, message_id) AS last_reading,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
       median(reading::DOUBLE) AS median_reading, stddev_pop(reading) AS stddev_reading
FROM publisher_readings
GROUP BY publisher_id, minute_start_ms
