-- uses: decoded_messages
SELECT driver_id, event_time AS seen_at, trip_id, lat, lon, status
FROM decoded_messages
WHERE feed = 'geo' AND timely AND driver_id IS NOT NULL AND located
QUALIFY row_number() OVER (
    PARTITION BY driver_id ORDER BY event_time DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
