WITH timed AS (
    SELECT arrived_us, reading,
           (SELECT floor(min(arrived_us) / 1000000)::BIGINT * 1000
            FROM messages WHERE address = 'temperature') AS origin_ms
    FROM queue_readings
)
SELECT window_no, origin_ms + window_no * 5000 AS window_start_ms, max(reading) AS max_reading
FROM (SELECT *, (arrived_us - origin_ms * 1000) // 5000000 AS window_no FROM timed)
GROUP BY ALL
