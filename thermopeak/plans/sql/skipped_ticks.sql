SELECT hour_start_ms, count(*) AS messages,
       coalesce(sum(gap - 1) FILTER (gap BETWEEN 2 AND 10), 0)::BIGINT AS skipped_ticks,
       count(DISTINCT publisher_id) FILTER (gap BETWEEN 2 AND 10) AS publishers_affected
FROM (
    SELECT hour_start_ms, publisher_id,
           (arrived_us - lag(arrived_us) OVER sent + 500000) // 1000000 AS gap
    FROM messages
    WHERE address = 'temperature' AND publisher_id IS NOT NULL
    WINDOW sent AS (PARTITION BY publisher_id ORDER BY arrived_at, message_id)
)
GROUP BY ALL
