WITH RECURSIVE reach(own_zone, zone_id) AS (
    SELECT zone_id, zone_id FROM zones
    UNION
    SELECT own_zone, parent_id
    FROM reach JOIN zones USING (zone_id)
    WHERE parent_id IN (SELECT zone_id FROM zones)
)
SELECT reach.zone_id, utc_day, max(reading) AS max_reading, count(*) AS readings,
       count(DISTINCT own_zone) AS source_zones
FROM zoned_readings JOIN reach ON own_zone = zoned_readings.zone_id
GROUP BY ALL
