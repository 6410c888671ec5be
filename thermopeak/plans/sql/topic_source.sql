SELECT partition_id, record_offset, record_ts,
       try(decode(record_key)) AS sensor_key, try(decode(record_value)) AS payload_text
FROM topic_records
WHERE topic = 'kafka.temperature'
