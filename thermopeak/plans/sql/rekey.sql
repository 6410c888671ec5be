SELECT partition_id, record_offset, 'temp' AS sensor_key, reading FROM topic_readings
