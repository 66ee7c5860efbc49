-- uses: decoded_messages
SELECT event_id, event_time, trip_id, user_id, driver_id, lat, lon, status, schema_version, msg_timestamp AS kafka_ts
FROM decoded_messages
WHERE feed = 'geo' AND timely AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, event_time ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
