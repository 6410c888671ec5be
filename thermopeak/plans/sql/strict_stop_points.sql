SELECT topic, partition_id, stop_offset,
       count(*) FILTER (stop_offset IS NULL OR record_offset < stop_offset) AS passed,
       max(reading) FILTER (stop_offset IS NULL OR record_offset < stop_offset) AS max_passed,
       count(*) FILTER (record_offset > stop_offset) AS blocked,
       count(*) FILTER (reading IS NULL) AS bad_records
FROM (
    SELECT *,
           min(record_offset) FILTER (reading IS NULL) OVER (PARTITION BY topic, partition_id)
               AS stop_offset
    FROM records
)
GROUP BY ALL
