SELECT (second_no - back) * 1000 AS window_start_ms, max(reading) AS max_reading, count(*) AS readings
FROM (
    SELECT floor(arrived_us / 1000000)::BIGINT AS second_no, reading, unnest(range(5)) AS back
    FROM queue_readings
)
GROUP BY ALL
