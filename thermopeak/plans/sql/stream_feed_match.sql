SELECT message_id, sensor_key, reading, count(*) AS twins
FROM queue_readings JOIN publishers USING (publisher_id) JOIN records USING (sensor_key, reading)
WHERE topic = 'kafka.temperature' AND abs(queue_readings.arrived_us - records.arrived_us) <= 1000000
GROUP BY ALL
