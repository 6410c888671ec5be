SELECT message_id, publisher_id, utc_day, reading AS max_reading,
       max(reading) OVER (
           PARTITION BY publisher_id, utc_day ORDER BY arrived_at, message_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_max
FROM publisher_readings
QUALIFY previous_max IS NULL OR reading > previous_max
