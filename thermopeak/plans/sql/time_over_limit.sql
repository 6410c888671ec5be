SELECT publisher_id, utc_day, sum(held_us) / 1e6 AS observed_seconds,
       sum(held_us * sign(excess)) / 1e6 AS over_seconds, sum(held_us * excess) / 1e6 AS degree_seconds
FROM (
    SELECT publisher_id, utc_day, greatest(reading::BIGINT - limit_c, 0) AS excess,
           least(lead(arrived_us) OVER sent - arrived_us, 5000000) AS held_us
    FROM zoned_readings
    WHERE limit_c IS NOT NULL
    WINDOW sent AS (PARTITION BY publisher_id ORDER BY arrived_at, message_id)
)
GROUP BY ALL
