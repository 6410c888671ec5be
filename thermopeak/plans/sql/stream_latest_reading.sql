SELECT sensor_key, arg_max(reading, (record_ts, arrival_no)) AS latest_reading,
       max(record_ts) AS latest_ts, max(reading) AS max_reading
FROM sensor_readings
GROUP BY ALL
