-- uses: decoded_messages, inside_zones
SELECT msg_partition, msg_offset, zone_id,
    md5(concat_ws(':', 'zone', msg_partition, msg_offset, zone_id))::UUID::VARCHAR AS event_id,
    decoded_messages.event_id AS source_event_id, timestamp_utc AS source_timestamp_utc,
    trip_id, user_id, driver_id, lat, lon, hazard AS reason
FROM decoded_messages
JOIN inside_zones USING (lat, lon)
WHERE feed = 'geo'
