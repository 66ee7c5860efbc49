-- uses: decoded_messages
WITH rides AS (
    SELECT trip_id, min(event_time) FILTER (status IN ('COMPLETED', 'CANCELLED')) AS ended_at,
        min({'began_at': event_time, 'lat': destination_lat, 'lon': destination_lon}) FILTER (
            status = 'STARTED' AND abs(destination_lat) <= 90 AND abs(destination_lon) <= 180
                AND (destination_lat != 0 OR destination_lon != 0)) AS goal
    FROM decoded_messages
    WHERE feed = 'lifecycle' AND timely
    GROUP BY trip_id
), pairs AS (
    SELECT *, lag(distance_m) OVER (PARTITION BY trip_id ORDER BY event_time, lat, lon) AS earlier_m
    FROM (
        SELECT DISTINCT trip_id, event_time, lat, lon,
            2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(goal.lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(goal.lat)) * pow(sin(radians(goal.lon - lon) / 2), 2)))) AS distance_m
        FROM decoded_messages JOIN rides USING (trip_id)
        WHERE feed = 'geo' AND timely AND located AND event_time >= goal.began_at AND (event_time >= ended_at) IS NOT TRUE
    )
    QUALIFY earlier_m IS NOT NULL
)
SELECT trip_id, event_time AS off_course_at, lat, lon, distance_m, closest_m
FROM (
    SELECT *, min(greatest(distance_m, earlier_m)) OVER (
        PARTITION BY trip_id ORDER BY event_time, lat, lon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closest_m
    FROM pairs
)
WHERE least(distance_m, earlier_m) - closest_m > 1000
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_time, lat, lon) = 1
