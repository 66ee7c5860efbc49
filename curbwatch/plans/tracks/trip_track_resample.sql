-- uses: track_points
WITH legs AS (
    SELECT trip_id, event_time, lat, lon,
        lead(event_time) OVER track AS to_time, lead(lat) OVER track AS to_lat, lead(lon) OVER track AS to_lon
    FROM (SELECT * FROM track_points QUALIFY point_no = min(point_no) OVER (PARTITION BY trip_id, event_time))
    WINDOW track AS (PARTITION BY trip_id ORDER BY event_time)
),
ticks AS (
    SELECT *, (epoch_us(tick) - epoch_us(event_time)) / (epoch_us(to_time) - epoch_us(event_time)) AS part,
        lon + part * (to_lon - lon + CASE WHEN to_lon - lon > 180 THEN -360 WHEN lon - to_lon > 180 THEN 360 ELSE 0 END)
            AS east
    FROM (
        SELECT *, unnest(range(date_trunc('minute', event_time), to_time, INTERVAL 30 SECOND)) AS tick
        FROM legs
        WHERE to_time <= event_time + INTERVAL 120 SECOND
    )
    WHERE tick > event_time
)
SELECT trip_id, event_time AS tick, lat, lon, false AS interpolated
FROM legs
WHERE event_time = time_bucket(INTERVAL 30 SECOND, event_time)
UNION ALL
SELECT trip_id, tick, lat + part * (to_lat - lat),
    CASE WHEN abs(to_lon - lon) <= 180 THEN east WHEN east >= 180 THEN east - 360 WHEN east < -180 THEN east + 360
        ELSE east END,
    true
FROM ticks
