-- uses: decoded_messages, payload_fields
SELECT feed, schema_version, name AS field_name, json_type,
    name IN ('timestamp_utc', 'trip_id', 'user_id', 'driver_id', 'schema_version') OR list_contains(CASE feed
        WHEN 'geo' THEN ['event_id', 'lat', 'lon', 'status']
        WHEN 'payment' THEN ['payment_id', 'card_id', 'amount', 'currency', 'lat', 'lon']
        ELSE ['event_id', 'event_type', 'ride_type', 'status', 'origin', 'destination', 'estimated_price', 'currency']
    END, name) AS is_known,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM payload_fields
JOIN decoded_messages USING (feed, msg_partition, msg_offset)
GROUP BY ALL
