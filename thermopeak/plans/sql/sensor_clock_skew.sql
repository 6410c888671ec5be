SELECT sensor_key, count(*) AS records, min(delay) AS min_delay_ms,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms, max(delay) AS max_delay_ms,
       count(*) FILTER (record_ts < previous_ts) AS backward_steps
FROM (
    SELECT sensor_key, record_ts, floor(arrived_us / 1000)::BIGINT - record_ms AS delay,
           lag(record_ts) OVER (PARTITION BY sensor_key ORDER BY arrived_at, partition_id, record_offset)
               AS previous_ts
    FROM records
    WHERE topic = 'kafka.temperature' AND sensor_key IS NOT NULL AND record_ts IS NOT NULL
)
GROUP BY ALL
