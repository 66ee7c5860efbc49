-- uses: decoded_messages, inside_zones
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    count(DISTINCT event_id) AS points, count(DISTINCT trip_id) AS trips, count(DISTINCT driver_id) AS drivers
FROM decoded_messages
JOIN inside_zones USING (lat, lon)
WHERE feed = 'geo' AND timely
GROUP BY ALL
