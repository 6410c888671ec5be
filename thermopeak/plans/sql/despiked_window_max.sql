SELECT window_start_ms, max(reading) AS raw_max, max(smoothed) AS despiked_max,
       count(*) FILTER (smoothed <> reading) AS changed
FROM (
    SELECT window_start_ms, reading,
           CASE WHEN publisher_id IS NOT NULL
                 AND arrived_us - lag(arrived_us) OVER sent <= 5000000
                 AND lead(arrived_us) OVER sent - arrived_us <= 5000000
                THEN list_sort([lag(reading) OVER sent, reading, lead(reading) OVER sent])[2]
                ELSE reading END AS smoothed
    FROM queue_readings
    WINDOW sent AS (PARTITION BY publisher_id ORDER BY arrived_at, message_id)
)
GROUP BY ALL
