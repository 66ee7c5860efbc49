-- uses: decoded_messages
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    floor(lat * 100)::BIGINT AS cell_y, floor(lon * 100)::BIGINT AS cell_x,
    count(DISTINCT trip_id) AS requests, count(DISTINCT driver_id) AS drivers,
    requests / nullif(drivers, 0) AS requests_per_driver
FROM (
    SELECT event_time, origin_lat AS lat, origin_lon AS lon, trip_id
    FROM decoded_messages
    WHERE feed = 'lifecycle' AND timely AND status = 'REQUESTED' AND trip_id IS NOT NULL AND origin_located
    UNION ALL BY NAME
    SELECT event_time, lat, lon, driver_id
    FROM decoded_messages
    WHERE feed = 'geo' AND timely AND driver_id IS NOT NULL AND located
)
GROUP BY window_start, cell_y, cell_x
