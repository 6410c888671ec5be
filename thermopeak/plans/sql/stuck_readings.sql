SELECT first(message_id ORDER BY arrived_at, message_id) AS first_message_id, publisher_id,
       min(arrived_at) AS started_at, max(arrived_at) AS ended_at, reading, count(*) AS readings
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY publisher_id ORDER BY arrived_at, message_id)
               - row_number() OVER (PARTITION BY publisher_id, reading ORDER BY arrived_at, message_id)
               AS run
    FROM publisher_readings
)
GROUP BY publisher_id, reading, run
HAVING count(*) >= 20
