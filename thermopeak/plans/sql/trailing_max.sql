SELECT message_id, publisher_id, reading,
       max(reading) OVER span AS trailing_max, count(*) OVER span AS trailing_readings
FROM publisher_readings
WINDOW span AS (PARTITION BY publisher_id ORDER BY arrived_us RANGE 4999999 PRECEDING)
