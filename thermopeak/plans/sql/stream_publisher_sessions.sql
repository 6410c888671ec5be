WITH marked AS (
    SELECT *, arrived_us - lag(arrived_us) OVER (PARTITION BY publisher_id ORDER BY arrived_us) AS pause_us
    FROM publisher_readings
)
SELECT publisher_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) AS readings, max(reading) AS max_reading
FROM (
    SELECT *,
           count(*) FILTER (pause_us > 30000000) OVER (PARTITION BY publisher_id ORDER BY arrived_us)
               AS session_no
    FROM marked
)
GROUP BY publisher_id, session_no
