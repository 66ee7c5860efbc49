-- uses: decoded_messages
SELECT trip_id, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY trip_id ORDER BY event_time, lat, lon) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_s, lat AS last_lat, lon AS last_lon
FROM decoded_messages
WHERE feed = 'geo' AND timely AND trip_id IS NOT NULL AND located
QUALIFY silent_s > 120
