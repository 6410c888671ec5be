SELECT address, utc_day,
       CASE WHEN age = 0 THEN 'open' WHEN age <= 2 THEN 'compacted' ELSE 'expired' END AS action,
       sum(deliveries)::BIGINT AS rows_before,
       (CASE WHEN age = 0 THEN sum(deliveries) WHEN age <= 2 THEN count(*) ELSE 0 END)::BIGINT AS rows_after,
       count(DISTINCT window_start_ms) FILTER (age > 2 AND reading IS NOT NULL) AS maxima_kept,
       max(reading) AS max_reading
FROM (SELECT *, max(utc_day) OVER () - utc_day AS age FROM messages)
JOIN (SELECT message_id, count(*) AS deliveries FROM queue_messages GROUP BY ALL) USING (message_id)
GROUP BY address, utc_day, age
