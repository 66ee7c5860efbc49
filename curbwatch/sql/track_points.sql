-- uses: geo_rows
-- Each trip's distinct points, with their place and the leg to the next one.
SELECT *,
    (epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS leg_s,
    2 * 6371000 * asin(sqrt(pow(sin(radians(next_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(next_lat)) * pow(sin(radians(next_lon - lon) / 2), 2))) AS leg_m
FROM (
    SELECT *,
        row_number() OVER track AS point_no,
        lead(event_time) OVER track AS next_time,
        lead(lat) OVER track AS next_lat,
        lead(lon) OVER track AS next_lon
    FROM (
        SELECT DISTINCT trip_id, event_time, lat, lon
        FROM geo_rows
        WHERE trip_id IS NOT NULL AND event_time IS NOT NULL AND located
    )
    WINDOW track AS (PARTITION BY trip_id ORDER BY event_time, lat, lon)
)
