WITH holders AS (
    SELECT *
    FROM queue_readings
    QUALIFY row_number() OVER (
        PARTITION BY window_start_ms ORDER BY reading DESC, arrived_at DESC, message_id DESC
    ) = 1
)
SELECT utc_day,
       row_number() OVER (PARTITION BY utc_day ORDER BY reading DESC, window_start_ms)::INTEGER AS place,
       window_start_ms, reading AS max_reading, message_id, publisher_id
FROM holders
QUALIFY place <= 10
