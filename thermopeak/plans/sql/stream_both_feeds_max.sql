SELECT window_start_ms, queue_max, topic_max, greatest(queue_max, topic_max) AS max_reading
FROM (SELECT window_start_ms, max(reading) AS queue_max FROM queue_readings GROUP BY ALL)
FULL JOIN (
    SELECT floor(arrived_us / 5000000)::BIGINT * 5000 AS window_start_ms, max(reading) AS topic_max
    FROM records
    WHERE topic = 'kafka.temperature' AND reading IS NOT NULL
    GROUP BY ALL
) USING (window_start_ms)
