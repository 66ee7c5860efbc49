-- uses: trip_events
WITH rides AS (
    SELECT trip_id,
        first(driver_id ORDER BY event_time, driver_id) FILTER (status = 'STARTED' AND driver_id IS NOT NULL) AS driver,
        min(event_time) FILTER (status = 'STARTED' AND driver_id IS NOT NULL) AS begins_at,
        min(event_time) FILTER (status = 'COMPLETED') AS ends_at
    FROM trip_events
    GROUP BY trip_id
    HAVING ends_at > begins_at
)
SELECT a.driver AS driver_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
    greatest(a.begins_at, b.begins_at) AS overlap_start, least(a.ends_at, b.ends_at) AS overlap_end,
    (epoch_us(overlap_end) - epoch_us(overlap_start)) / 1e6 AS overlap_s
FROM rides AS a
JOIN rides AS b ON a.driver = b.driver AND a.trip_id < b.trip_id AND a.begins_at < b.ends_at AND b.begins_at < a.ends_at
