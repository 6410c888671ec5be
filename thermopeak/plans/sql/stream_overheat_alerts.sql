SELECT message_id, publisher_id, arrived_at, reading,
       CASE WHEN reading > limit_c THEN 'raised' ELSE 'cleared' END AS alert
FROM zoned_readings
WHERE reading > limit_c OR reading <= limit_c::BIGINT - 3
QUALIFY (reading > limit_c)
    <> lag(reading > limit_c, 1, false) OVER (PARTITION BY publisher_id ORDER BY arrived_at, message_id)
