-- uses: decoded_messages, payload_fields
SELECT msg_partition, msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN mistyped THEN 'wrong_type'
        WHEN coalesce(event_id, '') = '' OR coalesce(trip_id, '') = '' THEN 'missing_id'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN NOT located THEN 'bad_position'
        ELSE 'ok'
    END AS outcome,
    event_id, trip_id, octet_length(msg_value) AS payload_bytes
FROM decoded_messages
LEFT JOIN (
    SELECT DISTINCT feed, msg_partition, msg_offset, true AS mistyped
    FROM payload_fields
    WHERE name IN ('lat', 'lon') AND json_type != 'null' AND number IS NULL
) USING (feed, msg_partition, msg_offset)
WHERE feed = 'geo'
