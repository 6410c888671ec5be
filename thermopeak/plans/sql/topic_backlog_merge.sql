SELECT partition_id, record_offset, partition_time, row_number() OVER replay AS replay_no,
       max(record_ms) OVER replay >= window_start_ms + 5000000 + 86400000 AS expired
FROM (
    SELECT *, max(record_ts) OVER (PARTITION BY partition_id ORDER BY record_offset) AS partition_time
    FROM topic_readings
)
WINDOW replay AS (ORDER BY partition_time, partition_id, record_offset)
