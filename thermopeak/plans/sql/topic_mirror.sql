SELECT topic, partition_id, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT
           AS stored_size
FROM records
GROUP BY ALL
