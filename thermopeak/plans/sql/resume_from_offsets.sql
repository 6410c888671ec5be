WITH starts AS (
    SELECT partition_id, next_offset
    FROM offset_commits
    WHERE group_name = 'max-service' AND topic = 'kafka.temperature'
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT partition_id, window_start_ms, count(*) AS readings,
       min(record_offset) AS first_offset, max(reading) AS max_reading
FROM topic_readings LEFT JOIN starts USING (partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
GROUP BY ALL
