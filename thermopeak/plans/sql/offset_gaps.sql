SELECT topic, partition_id,
       lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 1
           AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - first_missing AS missing
FROM records
QUALIFY missing > 0
