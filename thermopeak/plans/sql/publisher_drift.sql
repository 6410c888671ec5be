SELECT publisher_id, count(*) AS readings, regr_slope(reading, day_no) AS degrees_per_day,
       regr_intercept(reading, day_no) AS fitted_last
FROM (
    SELECT publisher_id, reading,
           (arrived_us - max(arrived_us) OVER (PARTITION BY publisher_id)) / 86400e6 AS day_no
    FROM publisher_readings
    WHERE reading BETWEEN -50 AND 150
)
GROUP BY ALL
HAVING min(day_no) <= -1
