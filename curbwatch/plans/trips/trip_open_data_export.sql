-- uses: trip_events
WITH trips AS (
    SELECT * FROM trip_events
    WHERE status = 'COMPLETED' AND user_id IS NOT NULL AND origin_located AND destination_located
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY event_time, user_id, origin_lat, origin_lon, destination_lat, destination_lon) = 1
), placed AS (
    SELECT trip_id, user_id, level, {
        'window_start': date_trunc(period, event_time)::TIMESTAMP,
        'origin_y': floor(origin_lat * cells)::BIGINT, 'origin_x': floor(origin_lon * cells)::BIGINT,
        'destination_y': floor(destination_lat * cells)::BIGINT, 'destination_x': floor(destination_lon * cells)::BIGINT
    } AS place
    FROM trips, (VALUES (1, 'hour', 100), (2, 'day', 100), (3, 'day', 10), (4, NULL, NULL)) AS levels(level, period, cells)
), one AS (
    FROM placed WHERE level = 1 QUALIFY count(DISTINCT user_id) OVER (PARTITION BY place) >= 5
), two AS (
    FROM one UNION ALL
    FROM placed ANTI JOIN one USING (trip_id) WHERE level = 2 QUALIFY count(DISTINCT user_id) OVER (PARTITION BY place) >= 5
), three AS (
    FROM two UNION ALL
    FROM placed ANTI JOIN two USING (trip_id) WHERE level = 3 QUALIFY count(DISTINCT user_id) OVER (PARTITION BY place) >= 5
)
SELECT level, place.*, trips, riders
FROM (
    SELECT level, place, count(*) AS trips, count(DISTINCT user_id) AS riders
    FROM (FROM three UNION ALL FROM placed ANTI JOIN three USING (trip_id) WHERE level = 4)
    GROUP BY level, place
)
