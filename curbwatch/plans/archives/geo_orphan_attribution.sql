-- uses: geo_rows
SELECT orphan.event_id, orphan.driver_id, orphan.event_time,
    if(count(DISTINCT other.trip_id) = 1, min(other.trip_id), NULL) AS trip_id,
    CASE count(DISTINCT other.trip_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'attributed' ELSE 'ambiguous' END AS verdict
FROM geo_rows AS orphan
LEFT JOIN geo_rows AS other ON other.driver_id = orphan.driver_id AND other.trip_id != ''
    AND abs(floor(epoch(other.event_time) / 60) - floor(epoch(orphan.event_time) / 60)) <= 1
WHERE coalesce(orphan.trip_id, '') = '' AND orphan.driver_id != '' AND orphan.event_time IS NOT NULL
GROUP BY orphan.event_id, orphan.driver_id, orphan.event_time
