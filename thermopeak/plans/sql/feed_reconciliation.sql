WITH from_queue AS (
    SELECT sensor_key, minute_start_ms, max(reading) AS queue_max
    FROM queue_readings JOIN publishers USING (publisher_id)
    GROUP BY ALL
),
from_topic AS (
    SELECT sensor_key, floor(record_ms / 60000)::BIGINT * 60000 AS minute_start_ms,
           max(reading) AS topic_max
    FROM sensor_readings
    GROUP BY ALL
)
SELECT sensor_key, minute_start_ms AS window_start_ms, queue_max, topic_max,
       CASE WHEN queue_max = topic_max THEN 'equal'
            WHEN queue_max <> topic_max THEN 'different'
            WHEN topic_max IS NULL THEN 'queue_only'
            ELSE 'topic_only' END AS outcome
FROM from_queue FULL JOIN from_topic USING (sensor_key, minute_start_ms)
WHERE sensor_key IN (SELECT sensor_key FROM from_queue INTERSECT SELECT sensor_key FROM from_topic)
