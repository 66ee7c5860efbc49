-- uses: geo_rows
SELECT driver_id, point_no, from_time, to_time, distance_m, distance_m / nullif(gap_s, 0) AS speed_mps
FROM (
    SELECT driver_id, row_number() OVER track AS point_no,
        lag(event_time) OVER track AS from_time, event_time AS to_time,
        lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon,
        (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS gap_s,
        2 * 6371000 * asin(sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lon - from_lon) / 2), 2))) AS distance_m
    FROM (
        SELECT DISTINCT driver_id, event_time, lat, lon
        FROM geo_rows
        WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND located
    )
    WINDOW track AS (PARTITION BY driver_id ORDER BY event_time, lat, lon)
)
WHERE distance_m > 500 AND distance_m > 55 * gap_s
