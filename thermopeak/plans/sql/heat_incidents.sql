WITH RECURSIVE hot AS (
    SELECT zone_id, parent_id, hour_start_ms, max(reading) AS peak,
           row_number() OVER (ORDER BY hour_start_ms, zone_id) AS cell
    FROM zoned_readings
    WHERE reading > limit_c
    GROUP BY zone_id, parent_id, hour_start_ms
),
touches AS (
    SELECT a.cell, b.cell AS other
    FROM hot a JOIN hot b ON b.hour_start_ms BETWEEN a.hour_start_ms - 3600000 AND a.hour_start_ms + 3600000
    WHERE a.zone_id IN (b.zone_id, b.parent_id) OR a.parent_id IN (b.zone_id, b.parent_id)
),
reach(origin, cell) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT origin, other FROM reach JOIN touches USING (cell) WHERE other > origin
)
SELECT min(hour_start_ms) AS start_ms, arg_min(zone_id, cell) AS first_zone_id,
       max(hour_start_ms) + 3600000 AS end_ms, count(*) AS cells,
       count(DISTINCT zone_id) AS zone_count, max(peak) AS peak_reading
FROM hot JOIN (SELECT cell, min(origin) AS incident FROM reach GROUP BY cell) USING (cell)
GROUP BY incident
