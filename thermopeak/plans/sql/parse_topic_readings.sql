SELECT partition_id, record_offset, record_ts, sensor_key, payload_text, reading,
       CASE WHEN reading IS NULL THEN 'malformed'
            WHEN record_ts IS NULL THEN 'untimed'
            ELSE 'ok' END AS status
FROM records
WHERE topic = 'kafka.temperature'
