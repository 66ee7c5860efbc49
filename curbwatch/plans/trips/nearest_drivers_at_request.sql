-- uses: trip_events, geo_rows
WITH requests AS (
    SELECT trip_id, event_time AS requested_at, origin_lat, origin_lon
    FROM trip_events
    WHERE status = 'REQUESTED' AND origin_located
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_time, origin_lat, origin_lon) = 1
),
latest AS (
    SELECT requests.trip_id, driver_id, event_time AS seen_at,
        2 * 6371000 * asin(sqrt(pow(sin(radians(lat - origin_lat) / 2), 2)
            + cos(radians(origin_lat)) * cos(radians(lat)) * pow(sin(radians(lon - origin_lon) / 2), 2))) AS distance_m
    FROM requests
    JOIN geo_rows ON event_time BETWEEN requested_at - INTERVAL 300 SECOND AND requested_at
    WHERE driver_id IS NOT NULL AND located
    QUALIFY row_number() OVER (PARTITION BY requests.trip_id, driver_id ORDER BY event_time DESC, lat, lon) = 1
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY distance_m, driver_id)::INTEGER AS place,
    driver_id, seen_at, distance_m
FROM latest
WHERE distance_m <= 3000
QUALIFY place <= 3
