WITH log_ends AS (
    SELECT DISTINCT topic, partition_id, arrived_at,
           max(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) + 1 AS log_end
    FROM topic_records
)
SELECT commit_id, group_name, c.topic, c.partition_id, log_end, log_end - next_offset AS lag_records
FROM offset_commits c
ASOF LEFT JOIN log_ends e
    ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.committed_at >= e.arrived_at
