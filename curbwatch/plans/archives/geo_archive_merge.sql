-- uses: geo_rows, decoded_messages
SELECT event_id, timestamp_utc, trip_id, user_id, driver_id, lat, lon, status, schema_version, kafka_ts
FROM geo_rows
UNION ALL
SELECT event_id, timestamp_utc, trip_id, user_id, driver_id, lat, lon, status, schema_version, msg_timestamp
FROM decoded_messages
ANTI JOIN (SELECT event_id FROM geo_rows) USING (event_id)
WHERE feed = 'geo' AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
